"""The polled online-order feed applied page by page.

A micro-batch validates its pages' orders and writes, per order, the first
valid occurrence's customer and the last valid occurrence's state with their
feed positions; the order table is the merge of those batch rows (first
customer, last state), so it equals the batch upsert after any number of
polls and restarts.  Lines are inserted only when their ``lineId`` is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.online_ingest import ORDER_SEQ, order_lines, valid_orders
from .common import LINE_RANGE, file_stream, first_seen, read_batches, run_to_end, stored_batch, write_batch


def _order_states(valid: DataFrame) -> DataFrame:
    seq = F.struct(*[F.col(c) for c in ORDER_SEQ])
    latest = F.struct(seq.alias("seq"), F.col("orderTs").alias("orderDatetime"), "shippingProvince", "orderStatus",
                      "paymentMethod", "fetchedAt")
    return valid.groupBy(F.col("orderId").alias("onlineOrderId")).agg(
        F.min_by(F.struct(seq.alias("seq"), F.col("customerId").alias("customerId")), seq).alias("first"),
        F.max_by(latest, seq).alias("last"))


def upsert_order_stream(spark: SparkSession, landing: str, root: str, schema, files_per_batch: int | None = None) -> None:
    def apply(batch: DataFrame, batch_id: int) -> None:
        valid = stored_batch(valid_orders(batch), f"{root}/valid_orders", batch_id)
        write_batch(_order_states(valid), f"{root}/order_states", batch_id)
        write_batch(first_seen(order_lines(valid), "lineId", f"{root}/seen", batch_id, LINE_RANGE), f"{root}/lines", batch_id)

    stream = file_stream(spark, landing, schema, files_per_batch)
    run_to_end(stream.writeStream.foreachBatch(apply), f"{root}/_checkpoint")


def stored_orders(spark: SparkSession, root: str) -> DataFrame:
    s = read_batches(spark, f"{root}/order_states")
    m = s.groupBy("onlineOrderId").agg(F.min_by("first", "first.seq").alias("first"),
                                       F.max_by("last", "last.seq").alias("last"))
    return m.select("onlineOrderId", F.col("first.customerId").alias("customerId"),
                    F.col("last.orderDatetime").alias("orderDatetime"),
                    F.col("last.shippingProvince").alias("shippingProvince"),
                    F.col("last.orderStatus").alias("orderStatus"), F.col("last.paymentMethod").alias("paymentMethod"),
                    F.col("last.fetchedAt").alias("lastFetchedAt"))


def stored_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/lines").drop("batch")
