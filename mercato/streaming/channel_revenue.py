"""Daily revenue per channel kept up to date as sales fact rows stream in.

A streaming aggregation by (sale date, channel) without a date window:
late rows still update their day.  The state holds one row per day and
channel.  Each trigger rewrites the complete (small) result table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.marts import DEFAULT_STATUSES
from .common import file_stream, run_to_end


#: Columns of the sales fact that the revenue is made of.
COLUMNS = ("saleDate", "channelName", "orderStatus", "quantity", "unitPrice", "discount")


def daily_channel_revenue(rows: DataFrame, statuses: Sequence[str] = DEFAULT_STATUSES) -> DataFrame:
    wanted = [s.lower() for s in statuses]
    kept = rows.filter(F.col("orderStatus").isNull() | F.lower("orderStatus").isin(wanted))
    return kept.groupBy("saleDate", "channelName").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("quantity") * F.col("unitPrice") - F.col("discount")).cast("double").alias("dailyRevenue"),
        F.sum("discount").cast("double").alias("totalDiscount"))


def channel_revenue_stream(spark: SparkSession, landing: str, root: str, schema,
                           statuses: Sequence[str] = DEFAULT_STATUSES) -> DataFrame:
    agg = daily_channel_revenue(file_stream(spark, landing, schema), statuses)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/current")

    run_to_end(agg.writeStream.outputMode("complete").foreachBatch(publish), f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/current")
