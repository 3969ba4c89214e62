"""Batch loads of the warehouse: the whole ETL run, facts alone, and facts from a date on.

Every load goes to a versioned store and is published whole or not at all.  The ETL run
writes its extracts once (cutting their lineage, since every dimension and fact reads
them), then dimensions and facts, rejects, quality tables, lineage and the quality report.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import DEFAULT_AS_OF, as_of_date
from ..store import Store
from ..tables import Feeds
from . import dims, extract, facts, lineage, quality
from .report import build_report, write_markdown

# Warehouse tables and the order they are written in.
TABLES = ("dimDate", "dimProduct", "dimCustomer", "dimStore", "dimGeography", "dimChannel", "dimPaymentMethod",
          "dimOrderStatus", "factSales", "factFeedback", "factInventorySnapshot")


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def rows_loaded(manifests: DataFrame) -> DataFrame:
    """Rows loaded per published run and table; of a run published more than once, the last attempt counts."""
    published = manifests.filter(F.col("publishedAt").isNotNull()).distinct()
    last = published.withColumn("_last", F.max("attempt").over(Window.partitionBy("runId"))).filter("attempt = _last")
    entries = F.transform("tables", lambda t: F.struct(t.tableName.alias("tableName"), t.rowsLoaded.alias("rowsLoaded")))
    always = F.array(*[F.struct(F.lit(t).alias("tableName"), F.lit(0).cast("bigint").alias("rowsLoaded")) for t in TABLES])
    listed = last.select("runId", "publishedAt", F.explode(F.concat(always, F.coalesce(entries, always))).alias("t"))
    return (listed.filter(F.col("t.tableName").isNotNull())
            .groupBy("runId", F.col("t.tableName").alias("tableName"))
            .agg(F.sum(F.coalesce("t.rowsLoaded", F.lit(0))).alias("rowsLoaded"), F.max("publishedAt").alias("publishedAt")))


def star_schema_load(f: Feeds, store: Store, as_of=None, default_country: str = dims.DEFAULT_COUNTRY) -> DataFrame:
    """One whole ETL run; returns the rows that each warehouse table holds."""
    spark, load = f.spark, store.load()

    # Extracts, written once: every dimension, fact and quality table below reads them.
    raw, n_sales = load.write("stage/raw_sales_lines", extract.raw_sales_lines(f))
    sales = extract.cleanse_sales(raw)
    fb, n_feedback = load.write("stage/feedback_extract", extract.feedback_extract(f, as_of))
    inv, n_stock = load.write("stage/inventory_extract", extract.inventory_extract(f, as_of))

    run_date = spark.range(1).select(as_of_date(as_of).alias("fullDate"))
    date_src = (sales.select(F.col("saleDate").alias("fullDate"))
                .unionByName(fb.select(F.col("submissionDate").alias("fullDate"))).unionByName(run_date))
    lookups = dims.lookup_dimensions(sales)
    built = {
        "dimDate": dims.date_dimension(date_src.filter(F.col("fullDate").isNotNull())),
        "dimProduct": dims.product_versions(f.products, f.categories),
        "dimCustomer": dims.customer_versions(f.shoppers),
        "dimStore": dims.store_dimension(sales, f.stores),
        "dimGeography": dims.geography_dimension(sales, default_country),
        "dimChannel": lookups.filter(F.col("lookup") == "channel").drop("lookup"),
        "dimPaymentMethod": lookups.filter(F.col("lookup") == "payment_method").drop("lookup"),
        "dimOrderStatus": lookups.filter(F.col("lookup") == "order_status").drop("lookup"),
        "factSales": facts.fact_sales_from(sales).withColumn("saleMonth", F.date_format("saleDate", "yyyy-MM")),
        "factFeedback": facts.fact_feedback_from(fb),
        "factInventorySnapshot": facts.inventory_fact_from(inv, as_of),
    }
    for name in TABLES:
        load.replace(name, built[name], "saleMonth" if name == "factSales" else None)
    counts = {name: load.tables[name]["rowsLoaded"] for name in TABLES}
    load.write("rejects", facts.constraint_rejects(sales, fb))

    # Quality: alerts and report tables of this run.
    srcs = quality.quality_sources(f, as_of, raw=raw, feedback=fb, inventory=inv)
    iqr = load.write("quality/outliers", quality.out.iqr_outliers(quality.long_values(srcs)))[0]
    report = load.write("quality/source_report", quality.source_report(srcs, iqr))[0]
    alerts = load.write("quality/alerts", quality.alerts(srcs, report, iqr))[0]
    rates = load.write("quality/rule_rates", quality.rates(srcs))[0]

    # Lineage of this run: one event per table written.  Facts are loaded from extracts and may drop rows.
    arrived = counts | {"factSales": n_sales, "factFeedback": n_feedback, "factInventorySnapshot": n_stock}
    now = _dt.datetime.now(_dt.timezone.utc)
    events = spark.createDataFrame(
        [(load.run_id, i + 1, "load", "warehouse", "staging", name, "staging", "warehouse", arrived[name], counts[name],
          None, [], now) for i, name in enumerate(TABLES)],
        "runId string, step int, stage string, dataSource string, sourceTable string, targetTable string, "
        "sourceDb string, targetDb string, rowsIn bigint, rowsOut bigint, qualityScore double, "
        "transformations array<string>, recordedAt timestamp")
    lineage.write_event_log(events, f"{load.folder}/lineage/events")
    journey = lineage.report_by_source(events)
    lineage.write_report(journey, f"{load.folder}/lineage/report")
    write_markdown(build_report(report, rates, alerts, iqr, journey), f"{load.folder}/quality/report")

    load.publish()
    return spark.createDataFrame([(k, int(counts[k])) for k in TABLES], "tableName string, rowsLoaded bigint")


def load_facts(f: Feeds, store: Store, since: _dt.date | None = None, as_of=None) -> DataFrame:
    """Load the facts again for all dates, or from ``since`` on, and replace what the store holds for these dates.

    Stored files of earlier dates stay as they are.  The inventory snapshot of the run date is always replaced whole.
    Returns the rows loaded per fact and date."""
    load, day = store.load(), _dt.date.fromisoformat(str(as_of or DEFAULT_AS_OF)[:10])
    surveys = extract.feedback_extract(f, as_of)
    if since is not None:
        surveys = surveys.filter(F.col("submissionDate") >= F.lit(since))
    sales = facts.fact_sales_from(extract.cleanse_sales(extract.raw_sales_lines(f, since)))
    loaded = {
        "saleDate": load.replace_dates("factSales", sales.withColumn("saleMonth", F.date_format("saleDate", "yyyy-MM")), "saleDate", since,
                                       partition_by="saleMonth"),
        "submissionDate": load.replace_dates("factFeedback", facts.fact_feedback_from(surveys), "submissionDate", since),
        "snapshotDate": load.replace_dates("factInventorySnapshot", facts.fact_inventory_snapshot(f, as_of), "snapshotDate", day,
                                           day + _dt.timedelta(days=1))}
    load.publish()
    names = dict(zip(loaded, ("factSales", "factFeedback", "factInventorySnapshot")))
    counts = None
    for column, rows in loaded.items():
        one = rows.groupBy(F.col(column).alias("factDate")).agg(F.count(F.lit(1)).alias("rowsLoaded")).select(
            F.lit(names[column]).alias("factTable"), "factDate", "rowsLoaded")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def version_changes(before: DataFrame, after: DataFrame, key: Column, table: str, amount: str | None = None) -> DataFrame:
    """Rows of a fact that one version added, removed or changed against another, and the columns that differ."""
    columns = sorted(before.columns)
    old, new = (df.select(key.alias("rowId"), F.struct(*columns).alias(side)) for df, side in ((before, "old"), (after, "new")))
    both = old.join(new, "rowId", "full")
    differ = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differ) > 0, "changed")
    money = lambda side: F.coalesce(F.col(f"{side}.{amount}"), F.lit(0))
    moved = (money("new") - money("old") if amount else F.lit(None)).cast("decimal(15,2)")
    return both.withColumn("change", change).filter("change is not null").select(
        F.lit(table).alias("factTable"), "rowId", "change",
        F.when(F.col("change") == "changed", differ).otherwise(F.array().cast("array<string>")).alias("changedColumns"),
        moved.alias("netAmountChange"))


def warehouse_changes(store: Store, before: str, after: str | None = None) -> DataFrame:
    """What the version ``after`` (the latest if not named) added, removed or changed in sales and feedback since ``before``."""
    old, new = store.open(before), store.open(after)
    sales = version_changes(old["factSales"].drop("saleMonth"), new["factSales"].drop("saleMonth"),
                            F.concat_ws(":", "channelName", F.col("lineId").cast("string")), "factSales", "netAmount")
    return sales.unionByName(version_changes(old["factFeedback"], new["factFeedback"], F.col("responseId").cast("string"), "factFeedback"))


def run_lineage(f: Feeds, root: str, as_of=None) -> DataFrame:
    """Rows in, out and dropped by every step of one run, per data source.

    The events are appended to the lineage log below ``root`` with run id and time."""
    run_id = uuid.uuid4().hex[:12]
    raw = _write(extract.raw_sales_lines(f), f"{root}/{run_id}/raw_sales_lines")
    fb = _write(extract.feedback_extract(f, as_of), f"{root}/{run_id}/feedback_extract")
    inv = _write(extract.inventory_extract(f, as_of), f"{root}/{run_id}/inventory_extract")
    sales = facts.fact_sales_from(extract.cleanse_sales(raw))
    loaded = {"posTransactions": sales.filter("channelName = 'POS'"), "onlineOrders": sales.filter("channelName = 'Online'"),
              "feedback": facts.fact_feedback_from(fb), "inventory": facts.inventory_fact_from(inv, as_of)}
    events = lineage.step_events(quality.source_scores(quality.quality_sources(f, as_of, raw, fb, inv)), loaded)
    events = events.withColumns({"runId": F.lit(run_id), "recordedAt": F.current_timestamp()})
    events.write.mode("append").json(f"{root}/lineage")
    schema = events.schema
    log = f.spark.read.schema(schema).json(f"{root}/lineage")
    return log.filter(F.col("runId") == run_id).drop("runId", "recordedAt")


def watermark(sales_fact: DataFrame, feedback_fact: DataFrame, inventory_fact: DataFrame,
              dates: DataFrame) -> DataFrame:
    """Latest dimension date referenced by any fact (null when none is)."""
    used = (sales_fact.select(F.col("saleDate").alias("fullDate"))
            .unionByName(feedback_fact.select(F.col("submissionDate").alias("fullDate")))
            .unionByName(inventory_fact.select(F.to_date("snapshotDate").alias("fullDate")))).distinct()
    return dates.select("fullDate").join(used, "fullDate", "left_semi").agg(F.max("fullDate").alias("watermark"))


def warehouse_watermark(f: Feeds, as_of=None) -> DataFrame:
    sales = extract.sales_lines(f)
    fb = extract.feedback_extract(f, as_of)
    run_date = f.spark.range(1).select(as_of_date(as_of).alias("fullDate"))
    dates = (sales.select(F.col("saleDate").alias("fullDate"))
             .unionByName(fb.select(F.col("submissionDate").alias("fullDate"))).unionByName(run_date))
    return watermark(facts.fact_sales_from(sales), facts.fact_feedback_from(fb),
                     facts.fact_inventory_snapshot(f, as_of), dates)
