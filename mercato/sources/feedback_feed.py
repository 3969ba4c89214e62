"""Survey deliveries read from landed JSON files.

A delivery file is either a flat array of responses or a page object
``{data: [...], totalPages}``; both shapes may be mixed in one folder.  The
fetch time is the file's modification time.  Output has the shape of the
``survey_responses`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESPONSE = ("responseId bigint, customerId string, onlineOrderId bigint, submissionDate string, "
            "satisfactionScore int, npsScore int, productRating int, deliveryRating int, freeTextComments string")
_FIELDS = [f.split()[0] for f in RESPONSE.split(", ")]


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    struct = "struct<" + ", ".join(f"{n}:{t}" for n, t in (f.split() for f in RESPONSE.split(", "))) + ">"
    raw = spark.read.schema(f"{RESPONSE}, data array<{struct}>, totalPages int").option("multiLine", True).json(path)
    raw = raw.withColumn("fetchedAt", F.col("_metadata.file_modification_time"))
    flat = raw.filter(F.col("data").isNull() & F.col("responseId").isNotNull()).select(*_FIELDS, "fetchedAt")
    paged = (raw.filter(F.col("data").isNotNull()).select(F.explode("data").alias("r"), "fetchedAt")
             .select(*[F.col("r")[c].alias(c) for c in _FIELDS], "fetchedAt"))
    return flat.unionByName(paged)
