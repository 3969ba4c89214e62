"""Access to the raw feed tables stored as Parquet below one folder."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_TABLES = (
    "stores", "cashiers", "categories", "products", "shoppers", "pos_csv_rows",
    "order_pages", "survey_responses", "stock_levels", "ingest_jobs",
    "change_events", "lineage_log", "csv_uploads", "run_manifests",
)


#: When the rows of a feed arrived; the other tables have no such time.
ARRIVED = {"pos_csv_rows": "receivedAt", "order_pages": "fetchedAt", "survey_responses": "fetchedAt", "products": "changedAt",
           "shoppers": "changedAt", "stock_levels": "recordedAt"}


@dataclass
class Feeds:
    """Lazy readers over ``<base>/<table>.parquet``.

    Each call returns a new scan so Catalyst prunes columns and pushes filters
    per query; nothing is cached here.
    """

    spark: SparkSession
    base: str
    overrides: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return self.spark.read.parquet(f"{self.base.rstrip('/')}/{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEED_TABLES:
            return self.table(name)
        raise AttributeError(name)

    def with_tables(self, **frames: DataFrame) -> "Feeds":
        """A copy where some tables are replaced by given DataFrames."""
        merged = dict(self.overrides)
        merged.update(frames)
        return Feeds(self.spark, self.base, merged)

    def received_before(self, time: str) -> "Feeds":
        """The feeds as they stood at ``time``."""
        return self.with_tables(**{name: self.table(name).filter(F.col(column) < F.lit(time).cast("timestamp"))
                                   for name, column in ARRIVED.items()})


def feeds(spark: SparkSession, base: str) -> Feeds:
    return Feeds(spark, base)
