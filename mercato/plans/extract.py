"""Denormalised extracts feeding the star schema: sales lines of both
channels, accepted surveys with customer and order, and the inventory
snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import python_title, strip_all
from ..operators.dedup import keep_last
from ..operators.lookup import lookup
from ..session import as_of_date, as_of_ts
from ..tables import Feeds
from .catalog import current_products, current_shoppers
from .feedback_ingest import feedback_ingest
from .online_ingest import inferred_products_from, order_lines, upsert_orders, valid_orders
from .pos_ingest import ingested_lines


def catalog_with_stubs(products: DataFrame, online_lines: DataFrame) -> DataFrame:
    """Current catalog state per SKU plus stub products for unknown online SKUs."""
    cur = current_products(products).select("productSKU", "productName", F.col("categoryId").cast("int"))
    stubs = inferred_products_from(online_lines, products).select("productSKU", "productName", "categoryId")
    return cur.unionByName(stubs)


def with_catalog(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``lines`` with current name and category of their product; a SKU that the catalog lacks has those of its stub."""
    catalog = current_products(products).select(F.col("productSKU").alias("_sku"), F.col("productName").alias("_name"),
                                                F.col("categoryId").cast("int").alias("_category"))
    stub = F.col("_sku").isNull()
    return (lines.join(lookup(catalog, "_sku", products.select("productSKU").distinct()), F.col("productSKU") == F.col("_sku"), "left")
            .withColumns({"productName": F.when(stub, F.col("productSKU")).otherwise(F.col("_name")),
                          "categoryId": F.when(stub, 0).otherwise(F.col("_category"))}).drop("_sku", "_name", "_category"))


def raw_sales_lines(f: Feeds, since: str | None = None) -> DataFrame:
    """Both channels' stored lines with catalog and category, product name as
    stored, plus cashier and total for the quality rules; with ``since``, those
    sold on this date or later."""
    valid = valid_orders(f.order_pages)
    return joined_sales(f, ingested_lines(f), order_lines(valid), upsert_orders(valid), since)


def joined_sales(f: Feeds, pos: DataFrame, lines: DataFrame, orders: DataFrame, since: str | None = None) -> DataFrame:
    """Stored lines of both channels with what registers and catalog know of them."""
    if since is not None:
        pos = pos.filter(F.to_date("transactionDatetime") >= F.lit(since).cast("date"))
        orders = orders.filter(F.to_date("orderDatetime") >= F.lit(since).cast("date"))
    # The store register is fixed-size: broadcast lookup for the province.
    stores = F.broadcast(f.stores.select(F.col("storeId").cast("int").alias("storeId"), "province"))
    pos = pos.join(stores, "storeId").select(
        F.lit("POS").alias("channel"), "lineId", F.col("posTransactionId").cast("string").alias("sourceTransactionId"),
        "transactionDatetime", "storeId", "province", F.lit(None).cast("string").alias("customerId"),
        F.lit(None).cast("string").alias("orderStatus"), F.lit(None).cast("string").alias("paymentMethod"),
        "productSKU", "quantity", "unitPrice", "discountApplied", "totalAmount", "cashierId")
    online = lines.join(orders, "onlineOrderId").select(
        F.lit("ONLINE").alias("channel"), "lineId", F.col("onlineOrderId").cast("string").alias("sourceTransactionId"),
        F.col("orderDatetime").alias("transactionDatetime"), F.lit(None).cast("int").alias("storeId"),
        F.col("shippingProvince").alias("province"), "customerId", "orderStatus", "paymentMethod",
        "productSKU", "quantity", "unitPrice", "discountApplied", "totalAmount",
        F.lit(None).cast("int").alias("cashierId"))
    # 25 fixed categories: broadcast; lines of unknown categories drop out.
    cats = F.broadcast(f.categories.select(F.col("categoryId").cast("int").alias("categoryId"),
                                           F.col("name").alias("categoryName")))
    both = pos.unionByName(online)
    return with_catalog(both, f.products).join(cats, "categoryId").withColumn("saleDate", F.to_date("transactionDatetime"))


def cleanse_sales(raw: DataFrame) -> DataFrame:
    """Name clean-up and money columns: strip and title-case the product name,
    clamp the discount at 0, gross = qty * price, net = gross - discount."""
    disc = F.greatest(F.coalesce(F.col("discountApplied"), F.lit(0)), F.lit(0)).cast("decimal(12,2)")
    gross = (F.col("quantity") * F.col("unitPrice")).cast("decimal(14,2)")
    return raw.select(
        "channel", "lineId", "sourceTransactionId", "transactionDatetime", "saleDate", "storeId", "province",
        "customerId", "orderStatus", "paymentMethod", "productSKU",
        python_title(strip_all("productName")).alias("productName"), "categoryName", "quantity",
        F.col("unitPrice").cast("decimal(12,2)").alias("unitPrice"), disc.alias("discount"),
        gross.alias("grossAmount"), (gross - disc).cast("decimal(14,2)").alias("netAmount"))


def sales_lines(f: Feeds) -> DataFrame:
    return cleanse_sales(raw_sales_lines(f))


def feedback_extract(f: Feeds, as_of=None) -> DataFrame:
    """Accepted surveys with a stored order (inner) and the customer's current
    register state (stub customers keep null name and email)."""
    surveys = feedback_ingest(f, as_of)
    orders = upsert_orders(valid_orders(f.order_pages)).select("onlineOrderId", F.col("shippingProvince").alias("province"))
    people = current_shoppers(f.shoppers).select("customerId", "fullName", "email")
    return (surveys.join(orders, "onlineOrderId").join(people, "customerId", "left")
            .select("responseId", "customerId", "fullName", "email", "onlineOrderId", "province", "submissionDate",
                    "satisfactionScore", "npsScore", "productRating", "deliveryRating",
                    F.coalesce(strip_all("freeTextComments") != "", F.lit(False)).alias("hasFreeText")))


def reference_store(stores: DataFrame):
    """The store with the smallest id (a fixed-size register): one row."""
    return stores.orderBy("storeId").limit(1).collect()


def inventory_extract(f: Feeds, as_of=None) -> DataFrame:
    """Latest stock record per inventory id at the run time, with catalog,
    category and days since restock; every row is attached to the lowest
    store id."""
    rec = f.stock_levels.filter(F.col("recordedAt") <= as_of_ts(as_of))
    latest = keep_last(rec.select("inventoryId", "productSKU", "currentStockQty", "reorderThreshold",
                                  "lastRestockedDate", "recordedAt"),
                       ["inventoryId"], ["recordedAt", "currentStockQty", "reorderThreshold", "productSKU"])
    cur = current_products(f.products).select("productSKU", "productName", F.col("categoryId").cast("int"))
    cats = F.broadcast(f.categories.select(F.col("categoryId").cast("int").alias("categoryId"),
                                           F.col("name").alias("categoryName")))
    ref = reference_store(f.stores)
    store_id = F.lit(ref[0]["storeId"] if ref else None).cast("int")
    store_name = F.lit(ref[0]["storeName"] if ref else None).cast("string")
    province = F.lit(ref[0]["province"] if ref else None).cast("string")
    snap = as_of_date(as_of)
    return (latest.join(cur, "productSKU").join(cats, "categoryId")
            .select("inventoryId", "productSKU", "productName", "categoryName",
                    store_id.alias("storeId"), store_name.alias("storeName"), province.alias("province"),
                    F.col("currentStockQty").alias("stockQuantity"), "reorderThreshold", "lastRestockedDate",
                    F.date_diff(snap, F.col("lastRestockedDate")).alias("daysSinceRestock"),
                    (F.col("currentStockQty") < F.col("reorderThreshold")).alias("isBelowReorder")))
