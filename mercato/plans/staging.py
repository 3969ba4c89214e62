"""One staging store for all three feeds, and an account of every sales line.

A staging run ingests uploads, then online orders, then surveys, and publishes all
tables as one version of a store.  Staging tables and refused rows are made from the
whole input.  The job log grows: a run adds the uploads, polls and survey runs that it
does not hold yet.  So a second run over the same input changes no table, and a stopped
run leaves the version before it in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import as_of_ts
from ..store import Load, Store
from ..tables import Feeds
from . import feedback_ingest as surveys
from . import online_ingest as online
from . import pos_ingest as pos

#: The staging tables of a run.
TABLES = ("posTransaction", "posTransactionLine", "onlineOrder", "onlineOrderLine", "customer", "product", "feedbackSurvey")


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _log(load: Load, name: str, jobs: DataFrame, key: str) -> None:
    """Append the ``jobs`` that the stored log ``name`` does not hold."""
    if name in load.tables:
        jobs = jobs.join(load.store.read(load.tables[name]).select(key), key, "left_anti").select(jobs.columns)
    load.append(name, jobs)


def staging_load(f: Feeds, store: Store, as_of=None) -> DataFrame:
    """Publish the staging tables, the refused rows of each feed and the job log as one version of ``store``.

    Returns the rows that each staging table holds."""
    load = store.load()
    uploads, _ = load.write("parsed/uploads", pos.annotate_lines(f.pos_csv_rows, f.stores, f.cashiers, f.products))
    orders, _ = load.write("parsed/orders", online.valid_orders(f.order_pages))
    load.replace("posTransaction", pos.stored_headers(uploads))
    load.replace("posTransactionLine", pos.accepted_lines(uploads))
    stored_orders = load.replace("onlineOrder", online.upsert_orders(orders))
    lines = load.replace("onlineOrderLine", online.order_lines(orders))
    customers = load.replace("customer", f.shoppers.select("customerId").union(orders.select("customerId")).distinct())
    load.replace("product", f.products.select("productSKU").union(lines.select("productSKU")).distinct())
    judged, _ = load.write("parsed/surveys", surveys.judge_deliveries(f.survey_responses, customers, stored_orders, as_of))
    load.replace("feedbackSurvey", surveys.accepted_surveys(judged))
    counts = [(name, load.tables[name]["rowsLoaded"]) for name in TABLES]

    load.replace("refusedUploadFields", pos.error_report(uploads))
    load.replace("refusedOrders", online.refused_orders(f.order_pages))
    load.replace("refusedSurveys", judged.filter(F.col("refusal").isNotNull()))
    _log(load, "uploadJobs", pos.job_counters(uploads), "fileName")
    _log(load, "pollJobs", online.poll_log(f.order_pages, online.page_counters(f.order_pages)), "pollId")
    _log(load, "surveyJobs", surveys.ingest_summary(judged).withColumn("ranAt", as_of_ts(as_of)), "ranAt")
    load.publish()
    return store.spark.createDataFrame(counts, "tableName string, rowsStored bigint")


def line_outcomes(f: Feeds) -> DataFrame:
    """Every line of both feeds with its ``outcome``: loaded, or why it was dropped.

    Lines with equal ids are numbered in order of arrival; all but the first are duplicates."""
    from .extract import catalog_with_stubs

    def turn(*order: str) -> F.Column:
        return F.row_number().over(Window.partitionBy("lineId", "open").orderBy(*order))

    # Lines that were refused before share no id, and need no turn: a hash of their place spreads them.
    uploads = pos.annotate_lines(f.pos_csv_rows, f.stores, f.cashiers, f.products).withColumn(
        "open", F.when(F.col("status") != "accepted", F.hash("fileName", "lineNo")))
    shops = F.broadcast(f.stores.select(F.col("storeId").alias("hdrStore"), "province"))
    refused = F.create_map(*[F.lit(x) for x in ("error", "invalid_line", "store", "unknown_store", "cashier", "unknown_cashier",
                                                "sku", "unknown_product")])
    first = (F.when(F.col("status") != "accepted", F.try_element_at(refused, F.col("status")))
             .when(F.col("turn") > 1, "duplicate"))
    shop_lines = (uploads.withColumn("turn", turn(*pos.FILE_ORDER, "lineNo")).join(shops, "hdrStore", "left").select(
        F.lit("pos").alias("source"), F.concat_ws(":", "fileName", "lineNo").alias("place"),
        F.col("product_sku").alias("productSKU"), "province", first.alias("refusal")))

    orders = online.upsert_orders(online.valid_orders(f.order_pages)).select("onlineOrderId", F.col("shippingProvince").alias("province"),
                                                                             F.lit(True).alias("stored"))
    fetched = online.judged_lines(f.order_pages).withColumn(
        "open", F.when(~(F.col("orderValid") & F.col("lineValid")), F.hash(*online.ORDER_SEQ, "linePos")))
    first = (F.when(~F.col("orderValid"), "invalid_order").when(~F.col("lineValid"), "invalid_line")
             .when(F.col("turn") > 1, "duplicate").when(F.col("stored").isNull(), "unknown_order"))
    order_lines = (fetched.withColumn("turn", turn(*online.ORDER_SEQ, "linePos")).join(orders, "onlineOrderId", "left").select(
        F.lit("online").alias("source"), F.concat_ws(":", "pollId", "page", "orderPos", "linePos").alias("place"),
        "productSKU", "province", first.alias("refusal")))

    named = F.broadcast(f.categories.select(F.col("categoryId").cast("int").alias("categoryId"), F.lit(True).alias("named")))
    catalog = catalog_with_stubs(f.products, online.online_order_lines(f)).join(named, "categoryId", "left").select("productSKU", "named")
    outcome = (F.when(F.col("refusal").isNotNull(), F.col("refusal")).when(F.col("named").isNull(), "unknown_category")
               .when(F.col("province").isNull(), "no_province").otherwise("loaded"))
    return shop_lines.unionByName(order_lines).join(catalog, "productSKU", "left").select(
        "source", "place", "productSKU", outcome.alias("outcome"))


def feed_reconciliation(f: Feeds, root: str) -> DataFrame:
    """Lines per feed and outcome; the dropped lines are written below ``root``."""
    lines = _store(line_outcomes(f), f"{root}/lines")
    lines.filter("outcome != 'loaded'").write.partitionBy("outcome").parquet(f"{root}/dropped")
    return lines.groupBy("source", "outcome").agg(F.count(F.lit(1)).alias("lineCount"))
