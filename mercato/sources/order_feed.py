"""Online-order feed pages read from landed JSON files.

Layout: ``<root>/pollId=<n>/<page>.json``, one page per file as fetched
(``{page, limit, totalOrders, totalPages, data: [...]}``).  The poll id
comes from the folder, the fetch time from the file's modification time
unless the page carries ``fetchedAt``.  Output has the shape of the
``order_pages`` table, so every ingestion plan applies unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = ("struct<lineId:string,onlineOrderId:string,productSKU:string,quantity:string,unitPrice:string,"
        "discountApplied:string,totalAmount:string>")
ORDER = (f"struct<onlineOrderId:string,customerId:string,orderDatetime:string,shippingProvince:string,"
         f"orderStatus:string,paymentMethod:string,lines:array<{LINE}>>")
PAGE_SCHEMA = (f"fetchedAt timestamp, page int, limit int, totalOrders int, totalPages int, data array<{ORDER}>, "
               f"pollId bigint")


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    pages = spark.read.schema(PAGE_SCHEMA).option("multiLine", True).json(root)
    return pages.select(
        "pollId", F.coalesce("fetchedAt", F.col("_metadata.file_modification_time")).alias("fetchedAt"),
        "page", "limit", "totalOrders", "totalPages", "data")
