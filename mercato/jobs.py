"""Entry points of the named jobs: each takes a session and the folder of
the feed tables and returns the job's result as a lazy DataFrame.

Run parameters (run time, thresholds, paging) take the documented defaults
here; the functions in ``mercato.plans`` accept them explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import dims, extract, facts, feedback_ingest as fbi, joblog, lineage, marts, online_ingest as oi, pos_ingest as pi
from .plans import origins, quality, report, sales_analysis, staging, warehouse
from .session import run_dir
from .sources import pos_csv
from .store import Store
from .tables import Feeds, feeds


def _f(spark: SparkSession, base: str) -> Feeds:
    return feeds(spark, base)


def _sales(f: Feeds) -> DataFrame:
    return facts.wide_sales_fact(extract.sales_lines(f))


def _feedback(f: Feeds) -> DataFrame:
    return facts.fact_feedback_from(extract.feedback_extract(f))


# ------------------------------------------------------------ ingestion

def pos_csv_ingest(spark, base):
    return pi.pos_csv_ingest(_f(spark, base))


def pos_error_report(spark, base):
    return pi.pos_error_report(_f(spark, base))


def pos_job_counters(spark, base):
    return pi.pos_job_counters(_f(spark, base))


def pos_transaction_assembly(spark, base):
    return pi.pos_transaction_assembly(_f(spark, base))


def pos_line_listing(spark, base):
    return pi.pos_line_listing(_f(spark, base))


def order_feed_flatten(spark, base):
    return oi.order_feed_flatten(_f(spark, base))


def online_order_ingest(spark, base):
    return oi.online_order_ingest(_f(spark, base))


def online_order_lines(spark, base):
    return oi.online_order_lines(_f(spark, base))


def inferred_customers(spark, base):
    return oi.inferred_customers(_f(spark, base))


def inferred_products(spark, base):
    return oi.inferred_products(_f(spark, base))


def feedback_ingest(spark, base):
    return fbi.feedback_ingest(_f(spark, base))


def feedback_ingest_summary(spark, base):
    return fbi.feedback_ingest_summary(_f(spark, base))


def staging_load(spark, base, as_of=None):
    return staging.staging_load(_f(spark, base), Store(spark, run_dir(spark, "staging")), as_of)


def feed_reconciliation(spark, base):
    return staging.feed_reconciliation(_f(spark, base), run_dir(spark, "reconciliation"))


# ------------------------------------------------------------- extracts

def sales_lines(spark, base):
    return extract.sales_lines(_f(spark, base))


def feedback_extract(spark, base):
    return extract.feedback_extract(_f(spark, base))


def inventory_extract(spark, base):
    return extract.inventory_extract(_f(spark, base))


# ----------------------------------------------------------- dimensions

def dim_date(spark, base):
    return dims.dim_date(_f(spark, base))


def dim_product_scd2(spark, base):
    return dims.dim_product_scd2(_f(spark, base))


def dim_customer_scd2(spark, base):
    return dims.dim_customer_scd2(_f(spark, base))


def dim_store(spark, base):
    return dims.dim_store(_f(spark, base))


def dim_geography(spark, base):
    return dims.dim_geography(_f(spark, base))


def dim_lookup_values(spark, base):
    return dims.dim_lookup_values(_f(spark, base))


# ---------------------------------------------------------------- facts

def fact_sales(spark, base):
    return facts.fact_sales(_f(spark, base))


def fact_feedback(spark, base):
    return facts.fact_feedback(_f(spark, base))


def fact_inventory_snapshot(spark, base):
    return facts.fact_inventory_snapshot(_f(spark, base))


def check_constraint_rejects(spark, base):
    return facts.check_constraint_rejects(_f(spark, base))


# ---------------------------------------------------------------- marts

def kpi_summary(spark, base):
    return marts.kpi_summary(_sales(_f(spark, base)))


def overview_cards(spark, base):
    return marts.overview_cards(_sales(_f(spark, base)))


def daily_revenue(spark, base):
    return marts.daily_revenue(_sales(_f(spark, base)))


def daily_revenue_by_channel(spark, base):
    return marts.daily_revenue_by_channel(_sales(_f(spark, base)))


def channel_split_30d(spark, base):
    return marts.channel_split_30d(_sales(_f(spark, base)))


def channel_chart_series(spark, base):
    return marts.channel_chart_series(_sales(_f(spark, base)))


def monthly_revenue_trend(spark, base):
    return marts.monthly_revenue_trend(_sales(_f(spark, base)))


def weekly_summary(spark, base):
    return marts.weekly_summary(_sales(_f(spark, base)))


def latest_weeks(spark, base):
    return marts.latest_weeks(_sales(_f(spark, base)))


def product_revenue_rank(spark, base):
    return marts.product_revenue_rank(_sales(_f(spark, base)))


def top10_products(spark, base):
    return marts.top10_products(_sales(_f(spark, base)))


def product_sales_velocity(spark, base):
    return marts.product_sales_velocity(_sales(_f(spark, base)))


def top5_products_all_time(spark, base):
    return marts.top5_products(_sales(_f(spark, base)))


def top5_products_7d(spark, base):
    return marts.top5_products(_sales(_f(spark, base)), days=7)


def top5_products_30d(spark, base):
    return marts.top5_products(_sales(_f(spark, base)), days=30)


def category_turnover(spark, base):
    f = _f(spark, base)
    inv = extract.inventory_extract(f)
    return marts.category_turnover(_sales(f), inv)


def category_revenue(spark, base):
    return marts.category_revenue(_sales(_f(spark, base)))


def product_cards(spark, base):
    return marts.product_cards(_sales(_f(spark, base)))


def regional_comparison(spark, base):
    return marts.regional_comparison(_sales(_f(spark, base)))


def regional_satisfaction_nps(spark, base):
    return marts.regional_satisfaction_nps(_feedback(_f(spark, base)))


def store_regional_comparison(spark, base):
    f = _f(spark, base)
    return marts.store_regional_comparison(_sales(f), _feedback(f))


def regional_cards(spark, base):
    return marts.regional_cards(_sales(_f(spark, base)))


def customer_segments(spark, base):
    return marts.customer_segments(_sales(_f(spark, base)))


def customer_performance(spark, base):
    f = _f(spark, base)
    return marts.customer_performance(_sales(f), dims.dim_customer_scd2(f))


def top15_customers(spark, base):
    f = _f(spark, base)
    return marts.top15_customers(_sales(f), dims.dim_customer_scd2(f))


def customer_cards(spark, base):
    return marts.customer_cards(_sales(_f(spark, base)))


def filter_value_lists(spark, base):
    f = _f(spark, base)
    return marts.filter_value_lists(dims.dim_geography(f), dims.dim_product_scd2(f))


def customer_cohorts(spark, base):
    return sales_analysis.customer_cohorts(_sales(_f(spark, base)))


def product_pairs(spark, base):
    return sales_analysis.product_pairs(_sales(_f(spark, base)))


def product_version_sales(spark, base):
    f = _f(spark, base)
    return sales_analysis.product_version_sales(_sales(f), dims.dim_product_scd2(f))


def reorder_plan(spark, base, as_of=None):
    f = _f(spark, base)
    return sales_analysis.reorder_plan(_sales(f), extract.inventory_extract(f, as_of), as_of)


def filtered_dashboard(spark, base, date_from=None, date_to=None):
    return sales_analysis.filtered_dashboard(_sales(_f(spark, base)), date_from, date_to)


# -------------------------------------------------------------- quality

def quality_row_scores(spark, base):
    return quality.quality_row_scores(_f(spark, base))


def quality_rule_rates(spark, base):
    return quality.quality_rule_rates(_f(spark, base))


def quality_source_report(spark, base):
    return quality.quality_source_report(_f(spark, base))


def quality_health(spark, base):
    return quality.quality_health(_f(spark, base))


def outliers_iqr(spark, base):
    return quality.outliers_iqr(_f(spark, base))


def outliers_zscore(spark, base):
    return quality.outliers_zscore(_f(spark, base))


def outlier_fences_approx(spark, base):
    return quality.outlier_fences_approx(_f(spark, base))


def volume_spike(spark, base):
    return quality.volume_spike(_f(spark, base))


def anomaly_alerts(spark, base):
    return quality.anomaly_alerts(_f(spark, base))


def quality_report(spark, base):
    return report.quality_report(_f(spark, base))


# -------------------------------------------------------------- job log

def job_stats_today(spark, base):
    return joblog.job_stats_today(_f(spark, base).ingest_jobs)


def source_health(spark, base):
    return joblog.source_health(_f(spark, base).ingest_jobs)


def job_history(spark, base):
    return joblog.job_history(_f(spark, base).ingest_jobs)


def stale_job_reconciliation(spark, base):
    return joblog.reconcile(_f(spark, base).ingest_jobs, Store(spark, run_dir(spark, "job-log")))


# -------------------------------------------------------------- lineage

def lineage_report_by_source(spark, base):
    """The journeys of all sources; event log and report are written as JSON."""
    events, path = _f(spark, base).lineage_log, run_dir(spark, "lineage")
    report = lineage.report_by_source(events)
    lineage.write_event_log(events, f"{path}/events")
    lineage.write_report(report, f"{path}/report")
    return report


def lineage_chain(spark, base):
    """The chain of the first run (by id) for its first named source."""
    events = _f(spark, base).lineage_log
    first = (events.filter(F.col("dataSource").isNotNull()).orderBy("runId", "dataSource")
             .select("runId", "dataSource").limit(1).collect())
    run_id, source = (first[0]["runId"], first[0]["dataSource"]) if first else ("", "")
    return lineage.chain(events, run_id, source)


def lineage_trace_target(spark, base):
    """Trace of the first target table name."""
    events = _f(spark, base).lineage_log
    first = events.agg(F.min("targetTable")).first()[0]
    return lineage.trace_target(events, first or "")


# ------------------------------------------------------------ warehouse

def star_schema_load(spark, base):
    return warehouse.star_schema_load(_f(spark, base), Store(spark, run_dir(spark, "warehouse")))


def sales_line_origin(spark, base):
    store = Store(spark, run_dir(spark, "sales-origins"))
    return origins.load_sales_with_origins(_f(spark, base), store)


def warehouse_version_diff(spark, base, first_load="2024-10-01"):
    """Publish the facts as of ``first_load`` and those of today as two versions, and compare them."""
    f, store = _f(spark, base), Store(spark, run_dir(spark, "warehouse-versions"))
    warehouse.load_facts(f.received_before(first_load), store)
    first = store.manifest()["runId"]
    warehouse.load_facts(f, store)
    return warehouse.warehouse_changes(store, first)


def run_lineage(spark, base, as_of=None):
    return warehouse.run_lineage(_f(spark, base), run_dir(spark, "run-lineage"), as_of)


def warehouse_watermark(spark, base):
    return warehouse.warehouse_watermark(_f(spark, base))


def regional_comparison_csv_export(spark, base):
    f = _f(spark, base)
    path = run_dir(spark, "regional_export")
    rows = marts.regional_export_rows(marts.store_regional_comparison(_sales(f), _feedback(f)))
    marts.write_single_csv(rows, path)
    return marts.read_export(spark, path)


def late_row_quarantine(spark, base):
    from .streaming.late_rows import quarantine
    f = _f(spark, base)
    lines = pi.pos_csv_ingest(f).select("lineId", "fileName", "transactionDatetime")
    uploads = f.pos_csv_rows.groupBy("fileName").agg(F.min("receivedAt").alias("receivedAt"))
    return quarantine(lines, uploads, Store(spark, run_dir(spark, "late-lines")))


def pos_upload_read(spark, base):
    return pos_csv.load_uploads(_f(spark, base).csv_uploads, Store(spark, run_dir(spark, "csv-uploads")))


def pos_upload_preview(spark, base):
    return pos_csv.preview(_f(spark, base).csv_uploads)


def online_page_counters(spark, base):
    """Per page; the log of polls and the refused orders are stored beside it."""
    return oi.log_polls(_f(spark, base).order_pages, Store(spark, run_dir(spark, "order-polls")))


def dim_product_scd2_merge(spark, base, first_load="2023-12-01", as_of=None):
    """Apply the catalog to the dimension of ``first_load``, store the result for the
    next run, and make sure that the same batch changes nothing more."""
    f, path = _f(spark, base), run_dir(spark, "dim-product")
    first = dims.product_versions(f.products.filter(F.col("changedAt") < F.lit(first_load).cast("timestamp")), f.categories)
    dims.merge_product_batch(first, f.products, f.categories, as_of).write.parquet(path)
    merged = spark.read.parquet(path)
    again = dims.merge_product_batch(merged, f.products, f.categories, as_of)
    if not again.exceptAll(merged).isEmpty() or not merged.exceptAll(again).isEmpty():
        raise RuntimeError("the product dimension changed when the same batch was applied again")
    return merged


def rows_loaded_log(spark, base):
    return warehouse.rows_loaded(_f(spark, base).run_manifests)
