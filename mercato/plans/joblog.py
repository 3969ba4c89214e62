"""Ingestion job log: daily counters, source health, paged history and
stale-job reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dedup import keep_last
from ..operators.paging import page
from ..session import as_of_date, as_of_ts
from ..store import Store

# Sources shown on the health panel, in display order.
HEALTH_SOURCES = ("pos", "online", "inventory", "feedback")
STALE_MINUTES = 10


def job_stats_today(jobs: DataFrame, as_of=None) -> DataFrame:
    j = jobs.filter(F.col("source").isin("pos", "online"))
    today = F.to_date("createdAt") == as_of_date(as_of)
    return j.agg(
        F.count_if(today).alias("jobsToday"),
        F.count_if(today & (F.col("status") == "completed")).alias("succeededToday"),
        F.count_if(today & (F.col("status") == "failed")).alias("failedToday"),
        F.coalesce(F.sum(F.when(F.col("status") == "completed", F.col("validRows"))), F.lit(0))
        .cast("bigint").alias("recordsIngested"))


def relative_label(ts: F.Column, as_of=None) -> F.Column:
    """'Never', 'Just now', 'Nm ago', 'Nh ago' or 'Nd ago' from whole minutes before the run time."""
    m = F.floor((F.unix_micros(as_of_ts(as_of)) - F.unix_micros(ts)) / F.lit(60_000_000))
    return (F.when(ts.isNull(), "Never")
            .when(m < 1, "Just now")
            .when(m < 60, F.concat(m.cast("string"), F.lit("m ago")))
            .when(m < 1440, F.concat(F.floor(m / 60).cast("string"), F.lit("h ago")))
            .otherwise(F.concat(F.floor(m / 1440).cast("string"), F.lit("d ago"))))


def source_health(jobs: DataFrame, as_of=None) -> DataFrame:
    spark = jobs.sparkSession
    latest = keep_last(jobs.select("source", "createdAt", "jobId", "status", "updatedAt"), ["source"],
                       ["createdAt", "jobId"])
    srcs = spark.createDataFrame([(s,) for s in HEALTH_SOURCES], "source string")
    j = srcs.join(latest, "source", "left")
    health = F.when(F.col("status") == "completed", "healthy").when(F.col("status") == "failed", "down").otherwise("degraded")
    return j.select("source", health.alias("health"), F.col("updatedAt").alias("lastSyncAt"),
                    relative_label(F.col("updatedAt"), as_of).alias("lastSyncLabel"))


def job_history(jobs: DataFrame, page_no: int = 1, page_size: int = 20) -> DataFrame:
    """One page of the merged history, newest first."""
    rows = jobs.select(
        "jobId", F.col("source").alias("sourceType"),
        F.when(F.col("status") == "running", "processing").otherwise(F.col("status")).alias("status"),
        "fileName", F.col("totalRows").alias("recordsTotal"), F.col("validRows").alias("recordsProcessed"),
        "rejectedRows", "errorRows",
        F.when(F.col("status") == "failed", F.lit("Ingestion failed"))
        .when((F.col("rejectedRows") > 0) | (F.col("errorRows") > 0),
              F.format_string("%d FK misses, %d format errors", F.col("rejectedRows"), F.col("errorRows")))
        .alias("errorMessage"),
        "createdAt", "updatedAt")
    return page(rows, [F.col("createdAt").desc(), F.col("jobId").desc()], page_no, page_size)


def stale_job_reconciliation(jobs: DataFrame, as_of=None, minutes: int = STALE_MINUTES) -> DataFrame:
    stale = (F.col("status") == "running") & (F.col("updatedAt") < as_of_ts(as_of) - F.expr(f"INTERVAL {int(minutes)} MINUTES"))
    new = F.when(stale, F.lit("failed")).otherwise(F.col("status"))
    return jobs.select("jobId", "source", "status", new.alias("newStatus"), (new != F.col("status")).alias("changed"))


def reconciled_log(jobs: DataFrame, as_of=None) -> DataFrame:
    """The job log with stale running jobs marked failed (and touched at the run time)."""
    r = stale_job_reconciliation(jobs, as_of).select("jobId", "newStatus", "changed")
    j = jobs.join(r, "jobId")
    return j.withColumn("status", F.col("newStatus")).withColumn(
        "updatedAt", F.when(F.col("changed"), as_of_ts(as_of)).otherwise(F.col("updatedAt"))).drop("newStatus", "changed")


def reconcile(jobs: DataFrame, store: Store, as_of=None) -> DataFrame:
    """Store the job log with stale jobs marked failed; returns every job's status before and after."""
    load = store.load()
    load.replace("jobLog", reconciled_log(jobs, as_of))
    load.publish()
    return stale_job_reconciliation(jobs, as_of)
