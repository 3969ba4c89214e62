"""Fact builders: sales, feedback and the periodic inventory snapshot.

Rows breaking the warehouse check constraints are diverted to a rejects
output instead of failing the load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_all
from ..session import as_of_date
from ..tables import Feeds
from .extract import feedback_extract, inventory_extract, sales_lines

SALES_COLUMNS = ("channelName", "channelType", "lineId", "sourceTransactionId", "saleDate", "productSKU",
                 "customerId", "storeId", "province", "paymentMethod", "orderStatus", "quantity", "unitPrice",
                 "discount", "grossAmount", "netAmount")

# Check constraints of the feedback fact: (name, column, low, high); null passes.
FEEDBACK_CHECKS = (
    ("satisfaction_range", "satisfactionScore", 1, 10),
    ("nps_range", "npsScore", 0, 10),
    ("product_rating_range", "productRating", 1, 5),
    ("delivery_rating_range", "deliveryRating", 1, 5),
)


def _feedback_ok() -> F.Column:
    ok = F.lit(True)
    for _, c, lo, hi in FEEDBACK_CHECKS:
        ok = ok & (F.col(c).isNull() | F.col(c).between(lo, hi))
    return ok


def sales_candidates(sales: DataFrame) -> DataFrame:
    """Sales lines with their members; lines without a province (required
    geography member) drop out.  Carries product name and category for the marts."""
    pos = F.col("channel") == "POS"
    return (sales.filter(F.col("province").isNotNull() & F.col("saleDate").isNotNull())
            .withColumn("channelName", F.when(pos, "POS").otherwise("Online"))
            .withColumn("channelType", F.when(pos, "In-Store").otherwise("E-Commerce")))


def wide_sales_fact(sales: DataFrame) -> DataFrame:
    """Loaded sales fact rows plus product name and category (the mart input)."""
    return sales_candidates(sales).filter(F.col("quantity") > 0)


def fact_sales_from(sales: DataFrame) -> DataFrame:
    return wide_sales_fact(sales).select(*SALES_COLUMNS)


def fact_sales(f: Feeds) -> DataFrame:
    return fact_sales_from(sales_lines(f))


def feedback_candidates(fb: DataFrame) -> DataFrame:
    return fb.filter(F.col("submissionDate").isNotNull() & F.col("customerId").isNotNull())


def fact_feedback_from(fb: DataFrame) -> DataFrame:
    return (feedback_candidates(fb).filter(_feedback_ok())
            .select("responseId", "submissionDate", "customerId", "province",
                    F.lit(None).cast("string").alias("productSKU"), "satisfactionScore", "npsScore",
                    "productRating", "deliveryRating", "hasFreeText"))


def fact_feedback(f: Feeds, as_of=None) -> DataFrame:
    return fact_feedback_from(feedback_extract(f, as_of))


def inventory_fact_from(inv: DataFrame, as_of=None) -> DataFrame:
    def present(c):
        return F.when(strip_all(c) != "", F.col(c))
    label = F.coalesce(present("storeName"), present("province"), F.lit("unknown"))
    return inv.select("inventoryId", as_of_date(as_of).alias("snapshotDate"), "productSKU", "storeId",
                      label.alias("locationLabel"), "stockQuantity", "reorderThreshold", "daysSinceRestock",
                      (F.col("stockQuantity") < F.col("reorderThreshold")).alias("isBelowReorder"))


def fact_inventory_snapshot(f: Feeds, as_of=None) -> DataFrame:
    return inventory_fact_from(inventory_extract(f, as_of), as_of)


def constraint_rejects(sales: DataFrame, fb: DataFrame) -> DataFrame:
    """One row per (fact table, row id, broken constraint)."""
    s = (sales_candidates(sales).filter(~(F.coalesce(F.col("quantity") > 0, F.lit(False))))
         .select(F.lit("factSales").alias("factTable"),
                 F.concat_ws(":", "channel", F.col("lineId").cast("string")).alias("rowId"),
                 F.lit("quantity_positive").alias("constraint")))
    checks = F.array(*[F.when(F.col(c).isNotNull() & ~F.col(c).between(lo, hi), F.lit(name))
                       for name, c, lo, hi in FEEDBACK_CHECKS])
    f2 = (feedback_candidates(fb).select(F.col("responseId").cast("string").alias("rowId"),
                                         F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("constraint"))
          .select(F.lit("factFeedback").alias("factTable"), "rowId", "constraint"))
    return s.unionByName(f2)


def check_constraint_rejects(f: Feeds, as_of=None) -> DataFrame:
    return constraint_rejects(sales_lines(f), feedback_extract(f, as_of))
