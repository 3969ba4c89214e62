"""Customer survey feed ingestion.

Deliveries are checked in feed order, first failure wins: the submission
date must be an ISO date (or date-time, date taken) not after the run date,
and the customer must be known (register or stub customers created by order
ingestion).  The order reference is optional and kept only when the order is
stored.  A response id is stored once, from its first accepted delivery;
re-deliveries are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parse import iso_date
from ..operators.dedup import keep_first
from ..session import as_of_date
from ..tables import Feeds
from .online_ingest import inferred_customers, online_order_ingest

SURVEY_COLUMNS = ("responseId", "customerId", "onlineOrderId", "submissionDate", "satisfactionScore",
                  "npsScore", "productRating", "deliveryRating", "freeTextComments")


def judge_deliveries(responses: DataFrame, known_customers: DataFrame, stored_orders: DataFrame,
                     as_of=None) -> DataFrame:
    """Every delivery with its parsed date and refusal reason (null when accepted)."""
    cust = known_customers.select("customerId").distinct().withColumn("_known", F.lit(True))
    orders = stored_orders.select(F.col("onlineOrderId").alias("_oid")).distinct()
    d = iso_date("submissionDate")
    j = (responses.withColumn("_date", d)
         .join(cust, "customerId", "left")
         .join(orders, F.col("onlineOrderId") == F.col("_oid"), "left"))
    reason = (F.when(F.col("_date").isNull(), "invalid submissionDate")
              .when(F.col("_date") > as_of_date(as_of), "submissionDate is in the future")
              .when(F.col("_known").isNull(), "customer not found"))
    return j.withColumn("refusal", reason)


def accepted_surveys(judged: DataFrame) -> DataFrame:
    acc = judged.filter(F.col("refusal").isNull()).select(
        "responseId", "customerId", F.col("_oid").alias("onlineOrderId"),
        F.col("_date").alias("submissionDate"), "satisfactionScore", "npsScore", "productRating",
        "deliveryRating", "freeTextComments", "fetchedAt")
    return keep_first(acc, ["responseId"], ["fetchedAt"]).drop("fetchedAt")


def _judged(f: Feeds, as_of=None) -> DataFrame:
    known = f.shoppers.select("customerId").unionByName(inferred_customers(f).select("customerId"))
    return judge_deliveries(f.survey_responses, known, online_order_ingest(f), as_of)


def feedback_ingest(f: Feeds, as_of=None) -> DataFrame:
    return accepted_surveys(_judged(f, as_of))


def ingest_summary(judged: DataFrame) -> DataFrame:
    """total = deliveries, errors = refused, created = distinct accepted ids,
    skipped = the rest (re-deliveries)."""
    agg = judged.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("refusal").isNotNull()).alias("errors"),
        F.count_distinct(F.when(F.col("refusal").isNull(), F.col("responseId"))).alias("created"))
    return agg.select("total", "created", (F.col("total") - F.col("errors") - F.col("created")).alias("skipped"),
                      "errors")


def feedback_ingest_summary(f: Feeds, as_of=None) -> DataFrame:
    return ingest_summary(_judged(f, as_of))
