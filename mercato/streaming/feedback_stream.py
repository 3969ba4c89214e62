"""Survey deliveries ingested as they land, ignoring re-deliveries.

Re-deliveries can come months after the first copy, far beyond any sensible
state retention, so duplicates are removed against the stored response ids of
the same ranges rather than with watermark-bounded state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.feedback_ingest import accepted_surveys, judge_deliveries
from .common import file_stream, first_seen, read_batches, run_to_end, stored_batch, write_batch


def ingest_feedback_stream(spark: SparkSession, landing: str, root: str, known_customers: DataFrame,
                           stored_orders: DataFrame, schema, as_of=None,
                           files_per_batch: int | None = None) -> None:
    def apply(batch: DataFrame, batch_id: int) -> None:
        accepted = stored_batch(accepted_surveys(judge_deliveries(batch, known_customers, stored_orders, as_of)), f"{root}/accepted", batch_id)
        write_batch(first_seen(accepted, "responseId", f"{root}/seen", batch_id), f"{root}/surveys", batch_id)

    stream = file_stream(spark, landing, schema, files_per_batch)
    run_to_end(stream.writeStream.foreachBatch(apply), f"{root}/_checkpoint")


def stored_surveys(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/surveys").select("responseId", "customerId", "submissionDate", "npsScore")
