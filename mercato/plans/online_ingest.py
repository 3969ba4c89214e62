"""Online order feed ingestion.

The feed is fetched as pages (``order_pages``: one row per page with an array
of orders, each with an array of lines).  An order is fetched again as its
status moves on, so the staging order table is an upsert: the first valid
occurrence sets the customer, later valid occurrences overwrite time,
province, status and payment.  Lines are insert-only by ``lineId``.

All of it is expressed as explode + partial aggregations keyed by order or
line id, so repeated fetches of one order collapse map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parse import blank_or_null, decimal_text, iso_timestamp, whole_number
from ..operators.dedup import keep_first
from ..store import Store
from ..tables import Feeds
from .pos_ingest import MAX_AMOUNT, MAX_GROSS

ORDER_FIELDS = ("onlineOrderId", "customerId", "orderDatetime", "shippingProvince", "orderStatus", "paymentMethod")
LINE_FIELDS = ("lineId", "onlineOrderId", "productSKU", "quantity", "unitPrice", "discountApplied", "totalAmount")
# Application order of orders: fetch time, poll, page, position in the page.
ORDER_SEQ = ("fetchedAt", "pollId", "page", "orderPos")


def flatten_orders(pages: DataFrame) -> DataFrame:
    """One row per order of each page (pages without orders give none)."""
    return (pages.select("pollId", "page", "fetchedAt", F.posexplode("data").alias("_pos", "o"))
            .select("pollId", "page", (F.col("_pos") + 1).cast("int").alias("orderPos"), "fetchedAt",
                    *[F.col("o")[c].alias(c) for c in ORDER_FIELDS], F.col("o")["lines"].alias("lines")))


def order_feed_flatten(f: Feeds) -> DataFrame:
    """One row per order line; an order without lines keeps one row with null line fields."""
    orders = flatten_orders(f.order_pages)
    out = orders.select("*", F.posexplode_outer("lines").alias("_lp", "l"))
    return out.select(
        "pollId", "page", "orderPos",
        F.when(F.col("l").isNotNull(), F.col("_lp") + 1).cast("int").alias("linePos"),
        "fetchedAt", *ORDER_FIELDS,
        F.col("l")["lineId"].alias("lineId"), F.col("l")["onlineOrderId"].alias("lineOrderId"),
        *[F.col("l")[c].alias(c) for c in LINE_FIELDS[2:]],
    )


def _parsed_orders(pages: DataFrame) -> tuple[DataFrame, F.Column]:
    """Every fetched order with parsed id and time, and the condition that it is valid."""
    o = flatten_orders(pages)
    present = None
    for c in ORDER_FIELDS:
        ok = ~blank_or_null(c)
        present = ok if present is None else present & ok
    parsed = o.withColumn("orderId", whole_number("onlineOrderId")).withColumn("orderTs", iso_timestamp("orderDatetime"))
    return parsed, (present & (F.col("orderId") > 0) & F.col("orderTs").isNotNull()
                    & (F.col("orderTs") <= F.col("fetchedAt")))


def valid_orders(pages: DataFrame) -> DataFrame:
    """Occurrences of orders that pass validation, with parsed id and time."""
    parsed, valid = _parsed_orders(pages)
    return parsed.filter(valid)


def refused_orders(pages: DataFrame) -> DataFrame:
    """Every fetched order that fails validation, as it came, with its ``errors``."""
    parsed, _ = _parsed_orders(pages)
    errors = [F.when(blank_or_null(c), F.lit(f"{c} is missing")) for c in ORDER_FIELDS]
    errors += [
        F.when(~blank_or_null("onlineOrderId") & ~F.coalesce(F.col("orderId") > 0, F.lit(False)),
               F.lit("onlineOrderId is not a whole number above 0")),
        F.when(~blank_or_null("orderDatetime") & F.col("orderTs").isNull(), F.lit("orderDatetime is not a date")),
        F.when(F.col("orderTs") > F.col("fetchedAt"), F.lit("orderDatetime is later than the fetch"))]
    return parsed.select(*ORDER_SEQ, *ORDER_FIELDS, F.array_compact(F.array(*errors)).alias("errors")).filter(F.size("errors") > 0)


def upsert_orders(valid: DataFrame) -> DataFrame:
    """Staging orders: customer from the first valid occurrence, the four
    mutable fields from the last one."""
    seq = F.struct(*[F.col(c) for c in ORDER_SEQ])
    latest = F.struct("orderTs", "shippingProvince", "orderStatus", "paymentMethod", "fetchedAt")
    agg = valid.groupBy("orderId").agg(
        F.min_by("customerId", seq).alias("customerId"),
        F.max_by(latest, seq).alias("_l"),
    )
    return agg.select(
        F.col("orderId").alias("onlineOrderId"), "customerId",
        F.col("_l.orderTs").alias("orderDatetime"), F.col("_l.shippingProvince").alias("shippingProvince"),
        F.col("_l.orderStatus").alias("orderStatus"), F.col("_l.paymentMethod").alias("paymentMethod"),
        F.col("_l.fetchedAt").alias("lastFetchedAt"))


def online_order_ingest(f: Feeds) -> DataFrame:
    return upsert_orders(valid_orders(f.order_pages))


def _parsed_lines(orders: DataFrame, *more: str) -> tuple[DataFrame, F.Column]:
    """Every line of ``orders`` with parsed fields, and the condition that it is valid."""
    ln = orders.select(*ORDER_SEQ, *more, F.posexplode("lines").alias("linePos", "l")).select(
        *ORDER_SEQ, *more, "linePos", *[F.col("l")[c].alias(c) for c in LINE_FIELDS])
    present = None
    for c in LINE_FIELDS:
        ok = ~blank_or_null(c)
        present = ok if present is None else present & ok
    parsed = ln.select(
        *ORDER_SEQ, *more, "linePos", present.alias("_present"),
        whole_number("lineId").alias("lineId"),
        whole_number("onlineOrderId").alias("onlineOrderId"),
        F.col("productSKU"),
        whole_number("quantity", "int").alias("quantity"),
        decimal_text("unitPrice").alias("_price"),
        decimal_text("discountApplied").alias("_disc"),
        decimal_text("totalAmount").alias("_total"),
    )
    ok = (F.col("_present") & (F.col("lineId") > 0) & (F.col("quantity") > 0) & F.col("onlineOrderId").isNotNull()
          & (F.col("_price") > 0) & (F.col("_disc") >= 0) & (F.col("_total") > 0)
          & (F.greatest("_price", "_disc", "_total") <= F.lit(MAX_AMOUNT).cast("decimal(10,2)"))
          & (F.col("quantity") * F.col("_price") <= F.lit(MAX_GROSS).cast("decimal(14,2)")))
    return parsed, ok


def judged_lines(pages: DataFrame) -> DataFrame:
    """Every fetched order line with its ids, and whether its order and the line itself are valid."""
    orders, valid = _parsed_orders(pages)
    lines, ok = _parsed_lines(orders.withColumn("orderValid", F.coalesce(valid, F.lit(False))), "orderValid")
    return lines.select(*ORDER_SEQ, "linePos", "lineId", "onlineOrderId", "productSKU", "orderValid",
                        F.coalesce(ok, F.lit(False)).alias("lineValid"))


def line_occurrences(valid: DataFrame) -> DataFrame:
    """Every valid line of valid orders, as often as it was fetched."""
    parsed, ok = _parsed_lines(valid)
    return parsed.filter(ok).select(
        *ORDER_SEQ, "linePos", "lineId", "onlineOrderId", "productSKU", "quantity",
        F.col("_price").cast("decimal(10,2)").alias("unitPrice"),
        F.col("_disc").cast("decimal(10,2)").alias("discountApplied"),
        F.col("_total").cast("decimal(10,2)").alias("totalAmount"))


def first_lines(occurrences: DataFrame) -> DataFrame:
    """The first occurrence of each ``lineId``."""
    return keep_first(occurrences, ["lineId"], [*ORDER_SEQ, "linePos"]).drop(*ORDER_SEQ, "linePos")


def order_lines(valid: DataFrame) -> DataFrame:
    """Staging lines: valid lines of valid orders, first occurrence per lineId."""
    return first_lines(line_occurrences(valid))


def online_order_lines(f: Feeds) -> DataFrame:
    return order_lines(valid_orders(f.order_pages))


def inferred_customers(f: Feeds) -> DataFrame:
    """Customer ids of valid orders unknown to the register, first seen when."""
    v = valid_orders(f.order_pages)
    known = f.shoppers.select("customerId").distinct()
    return (v.groupBy("customerId").agg(F.min("fetchedAt").alias("firstSeenAt"))
            .join(known, "customerId", "left_anti"))


def inferred_products_from(lines: DataFrame, products: DataFrame) -> DataFrame:
    known = products.select("productSKU").distinct()
    return (lines.select("productSKU").distinct().join(known, "productSKU", "left_anti")
            .select("productSKU", F.col("productSKU").alias("productName"),
                    F.lit(0).cast("int").alias("categoryId"), F.lit("Uncategorised").alias("categoryName")))


def inferred_products(f: Feeds) -> DataFrame:
    """Stub products for SKUs of stored online lines missing from the catalog."""
    return inferred_products_from(online_order_lines(f), f.products)


def page_counters(pages: DataFrame) -> DataFrame:
    """Per fetched page: its orders, those that are valid and those in error, as the job log counts them."""
    valid = valid_orders(pages).groupBy("pollId", "page").agg(F.count(F.lit(1)).alias("validOrders"))
    sizes = pages.groupBy("pollId", "page").agg(F.sum(F.coalesce(F.size("data"), F.lit(0))).alias("_size"))
    orders = F.greatest("_size", F.lit(0)).cast("bigint")
    ok = F.coalesce("validOrders", F.lit(0)).cast("bigint")
    return sizes.join(valid, ["pollId", "page"], "left").select(
        "pollId", "page", orders.alias("pageOrders"), ok.alias("validOrders"), (orders - ok).alias("errorOrders"))


def poll_log(pages: DataFrame, counters: DataFrame) -> DataFrame:
    """One row per poll: the totals that the feed announced, and what was fetched of them.

    ``counters`` are the ``page_counters`` of ``pages``."""
    announced = pages.groupBy("pollId").agg(
        F.min("fetchedAt").alias("startedAt"), F.max("fetchedAt").alias("endedAt"),
        F.max("totalPages").alias("totalPages"), F.max("totalOrders").alias("totalOrders"))
    fetched = counters.groupBy("pollId").agg(
        F.count(F.lit(1)).alias("pagesFetched"), F.sum("pageOrders").alias("ordersFetched"),
        F.sum("validOrders").alias("validOrders"), F.sum("errorOrders").alias("errorOrders"))
    return announced.join(fetched, "pollId").withColumn(
        "status", F.when(F.col("pagesFetched") >= F.col("totalPages"), "completed").otherwise("incomplete"))


def log_polls(pages: DataFrame, store: Store) -> DataFrame:
    """The ``page_counters``, stored together with a row per poll and the refused orders."""
    load = store.load()
    counters = load.replace("orderPages", page_counters(pages))
    load.replace("orderPolls", poll_log(pages, counters))
    load.replace("refusedOrders", refused_orders(pages))
    load.publish()
    return counters
