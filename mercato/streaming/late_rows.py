"""Quarantine of point-of-sale lines that arrive behind the event-time watermark.

Before each upload the watermark is the latest transaction time seen in
earlier uploads (only lines not dated after their own upload time count, so
future-dated junk cannot push it forward) minus a delay.  Lines of the upload
older than the watermark go to a late table instead of the live aggregates.

Two forms: ``late_lines`` computes it for a whole history in batch (the
running maximum over uploads is a range-partitioned prefix maximum, not a
single-task window); ``quarantine_stream`` applies it to a few uploads at a time as
files land, and keeps the running maximum from batch to batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ranking import exclusive_prefix_max
from ..plans.pos_ingest import accepted_lines, annotate_lines
from ..store import Store
from .common import LINE_RANGE, file_stream, first_seen, read_batches, run_to_end, stored_batch, write_batch

DEFAULT_DELAY_DAYS = 7


def late_lines(lines: DataFrame, uploads: DataFrame, delay_days: int = DEFAULT_DELAY_DAYS) -> DataFrame:
    """``lines``: stored lines (lineId, fileName, transactionDatetime);
    ``uploads``: one row per file with its receivedAt."""
    with_time = lines.join(uploads, "fileName")
    per_file = with_time.groupBy("fileName", "receivedAt").agg(
        F.max(F.when(F.col("transactionDatetime") <= F.col("receivedAt"), F.unix_micros("transactionDatetime")))
        .alias("_m"))
    files = uploads.join(per_file.drop("receivedAt"), "fileName", "left")
    run = exclusive_prefix_max(files, [("receivedAt", False), ("fileName", False)], "_m", "_before")
    wm = run.select("fileName", (F.timestamp_micros("_before") - F.expr(f"INTERVAL {int(delay_days)} DAYS"))
                    .alias("watermark"))
    return (with_time.join(wm, "fileName").filter(F.col("transactionDatetime") < F.col("watermark"))
            .select("lineId", "fileName", "transactionDatetime", "watermark"))


def quarantine(lines: DataFrame, uploads: DataFrame, store: Store, delay_days: int = DEFAULT_DELAY_DAYS) -> DataFrame:
    """Store the late lines of a whole history and their number per upload; returns the late lines."""
    load = store.load()
    # read twice: for the latest time in each upload, and to be compared with the watermark
    lines, _ = load.write("work/lines", lines)
    late = load.replace("lateLines", late_lines(lines, uploads, delay_days))
    load.replace("lateCounts", late.groupBy("fileName").agg(F.count(F.lit(1)).alias("lateLines")))
    load.publish()
    return late


def split_batch(lines: DataFrame, uploads: DataFrame, latest: int | None, delay_days: int) -> DataFrame:
    """``lines`` of a few uploads with their upload's ``watermark``; ``latest`` is the latest
    time (in microseconds) in all uploads before these."""
    times = lines.join(uploads, "fileName").groupBy("fileName").agg(
        F.max(F.when(F.col("transactionDatetime") <= F.col("receivedAt"), F.unix_micros("transactionDatetime"))).alias("_latest"))
    before = Window.orderBy("receivedAt", "fileName").rowsBetween(Window.unboundedPreceding, -1)  # one row an upload
    marks = uploads.join(times, "fileName", "left").select("fileName", F.greatest(F.max("_latest").over(before), F.lit(latest).cast("long")).alias("_m"))
    mark = F.timestamp_micros("_m") - F.expr(f"INTERVAL {int(delay_days)} DAYS")
    return lines.join(F.broadcast(marks.select("fileName", mark.alias("watermark"))), "fileName")


def quarantine_stream(spark: SparkSession, landing: str, root: str, stores: DataFrame, cashiers: DataFrame,
                      products: DataFrame, schema, delay_days: int = DEFAULT_DELAY_DAYS, files_per_batch: int | None = None) -> None:
    """Split the new lines of landed uploads into live and late, and count the late ones per upload.

    The latest time so far is kept with every batch, so a restart goes on from it."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        accepted = stored_batch(accepted_lines(annotate_lines(batch, stores, cashiers, products)), f"{root}/accepted", batch_id)
        lines = stored_batch(first_seen(accepted, "lineId", f"{root}/seen", batch_id, LINE_RANGE), f"{root}/lines", batch_id)
        uploads = stored_batch(batch.groupBy("fileName").agg(F.min("receivedAt").alias("receivedAt")), f"{root}/uploads", batch_id)
        last = spark.read.parquet(f"{root}/latest/batch={batch_id - 1}").first()[0] if batch_id else None
        split = split_batch(lines, uploads, last, delay_days)
        late = F.coalesce(F.col("transactionDatetime") < F.col("watermark"), F.lit(False))
        write_batch(split.filter(late).select("lineId", "fileName", "transactionDatetime", "watermark"), f"{root}/late", batch_id)
        write_batch(split.filter(~late).drop("watermark"), f"{root}/live", batch_id)
        write_batch(split.groupBy("fileName").agg(F.count_if(late).alias("lateLines")), f"{root}/late_counts", batch_id)
        known = F.when(F.col("transactionDatetime") <= F.col("receivedAt"), F.unix_micros("transactionDatetime"))
        write_batch(lines.join(uploads, "fileName").agg(F.greatest(F.max(known), F.lit(last).cast("long")).alias("latest")), f"{root}/latest", batch_id)

    stream = file_stream(spark, landing, schema, files_per_batch)
    run_to_end(stream.writeStream.foreachBatch(apply), f"{root}/_checkpoint")


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/late").drop("batch")


def late_counts(spark: SparkSession, root: str) -> DataFrame:
    """Late lines per upload that had lines of its own."""
    return read_batches(spark, f"{root}/late_counts").drop("batch")
