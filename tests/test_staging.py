import datetime
import os

from pyspark.sql import functions as F

from mercato import jobs
from mercato.plans.online_ingest import log_polls, valid_orders
from mercato.plans.staging import staging_load


def test_every_feed_line_is_accounted_for(spark, sf_small):
    got = jobs.feed_reconciliation(spark, sf_small)
    lines = {r["source"]: r["n"] for r in got.groupBy("source").agg(F.sum("lineCount").alias("n")).collect()}
    assert lines["pos"] == spark.read.parquet(f"{sf_small}/pos_csv_rows.parquet").count()
    assert lines["online"] == jobs.order_feed_flatten(spark, sf_small).filter("linePos is not null").count()
    loaded = {r["source"]: r["lineCount"] for r in got.filter("outcome = 'loaded'").collect()}
    facts = {r["channelName"].lower(): r["count"] for r in jobs.fact_sales(spark, sf_small).groupBy("channelName").count().collect()}
    assert loaded == facts


def test_run_lineage_counts_rows(spark, sf_small):
    got = {(r["dataSource"], r["stage"]): r for r in jobs.run_lineage(spark, sf_small).collect()}
    assert len(got) == 14
    assert all(r["rowsFiltered"] == r["rowsIn"] - r["rowsOut"] and 0 <= r["qualityScore"] <= 1 for r in got.values())
    assert got["pos", "load"]["rowsOut"] == jobs.fact_sales(spark, sf_small).filter("channelName = 'POS'").count()
    assert got["feedback", "load"]["rowsOut"] == jobs.fact_feedback(spark, sf_small).count()
