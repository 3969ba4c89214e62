"""Debounce of table-change notifications into ETL runs.

Notifications arrive in bursts; a burst ends when no notification follows
within ``quiet_seconds``.  Notifications are first merged per slot of less than this
time, in as many tasks as there are slots.  Whatever falls into one slot is one burst, so
only the few slots must be put in order and joined where the quiet time is not reached.

As a stream, each micro-batch joins its slots to the burst that was still open.  A burst
is closed once the quiet time has passed after it, or when the stream has ended, and then
starts one run through ``on_burst``.  A micro-batch that is repeated after a stop starts its
runs again, so a run must not mind being started twice, like the incremental load.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from .common import file_stream, first_seen, read_batches, run_to_end, stored_batch, write_batch

DEFAULT_QUIET_SECONDS = 300


def slots(events: DataFrame, quiet_seconds: int) -> DataFrame:
    """Notifications merged per slot: ``first`` and ``last`` time, ``eventCount`` and ``tables``."""
    slot = F.floor(F.unix_micros("receivedAt") / max(1, quiet_seconds * 1_000_000 // 2))
    return events.groupBy(slot.alias("_slot")).agg(F.min("receivedAt").alias("first"), F.max("receivedAt").alias("last"),
                                                   F.count(F.lit(1)).alias("eventCount"), F.collect_set("tableName").alias("tables")).drop("_slot")


def joined_bursts(parts: DataFrame, quiet_seconds: int) -> DataFrame:
    """Slots and bursts joined where less than the quiet time lies between them."""
    order = Window.orderBy("first")  # at most one row a slot
    quiet = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) >= quiet_seconds * 1_000_000
    numbered = parts.withColumn("_starts", F.coalesce(quiet, F.lit(True)).cast("int")).withColumn("_burst", F.sum("_starts").over(order))
    return numbered.groupBy("_burst").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("eventCount").alias("eventCount"),
                                          F.array_sort(F.array_distinct(F.flatten(F.collect_list("tables")))).alias("tables")).drop("_burst")


def as_runs(bursts: DataFrame, quiet_seconds: int) -> DataFrame:
    return bursts.select(F.col("first").alias("burstStart"), (F.col("last") + F.expr(f"INTERVAL {int(quiet_seconds)} SECONDS")).alias("runAt"),
                         "eventCount", "tables")


def bursts_batch(events: DataFrame, quiet_seconds: int = DEFAULT_QUIET_SECONDS) -> DataFrame:
    """Bursts of a static set of notifications (copies of an event count once)."""
    return as_runs(joined_bursts(slots(events.dropDuplicates(["eventId"]), quiet_seconds), quiet_seconds), quiet_seconds)


def debounce_stream(spark: SparkSession, landing: str, root: str, schema, quiet_seconds: int = DEFAULT_QUIET_SECONDS,
                    on_burst: Callable[[Row], None] | None = None, ended: bool = True) -> DataFrame:
    """Take in what has landed and start a run for each burst that is closed; returns the closed bursts.

    With ``ended``, no more notifications will come, and the burst still open is closed as well."""
    def close(bursts: DataFrame, batch_id: int) -> None:
        for burst in stored_batch(as_runs(bursts, quiet_seconds), f"{root}/bursts", batch_id).sort("burstStart").toLocalIterator():
            if on_burst is not None:
                on_burst(burst)

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = stored_batch(slots(first_seen(batch.dropDuplicates(["eventId"]), "eventId", f"{root}/seen", batch_id), quiet_seconds),
                           f"{root}/slots", batch_id)
        parts = new.unionByName(spark.read.schema(new.schema).parquet(f"{root}/open/batch={batch_id - 1}")) if batch_id else new
        bursts = joined_bursts(parts, quiet_seconds)
        # notifications come in order of time, so only the last burst can go on
        last = parts.agg(F.max("last")).first()[0]
        write_batch(bursts.filter(F.col("last") == F.lit(last)), f"{root}/open", batch_id)
        close(bursts.filter(F.col("last") < F.lit(last)), batch_id)

    run_to_end(file_stream(spark, landing, schema).writeStream.foreachBatch(apply), f"{root}/_checkpoint")
    done = read_batches(spark, f"{root}/bursts")
    if ended and done is not None:
        last_batch = done.sparkSession.read.parquet(f"{root}/open").agg(F.max("batch")).first()[0]
        if last_batch is not None:
            close(spark.read.parquet(f"{root}/open/batch={last_batch}"), last_batch + 1)
            done = read_batches(spark, f"{root}/bursts")
    return spark.createDataFrame([], "burstStart timestamp, runAt timestamp, eventCount long, tables array<string>") if done is None else done.drop("batch")
