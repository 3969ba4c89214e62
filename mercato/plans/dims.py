"""Dimension builders of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import calendar_parts
from ..functions.text import python_title, strip_all
from ..operators.scd2 import scd2_merge, scd2_versions
from ..session import as_of_date
from ..tables import Feeds
from .extract import feedback_extract, sales_lines

DEFAULT_COUNTRY = "Rwanda"

# Fixed channel members: name and type.
CHANNELS = (("POS", "In-Store"), ("Online", "E-Commerce"))


def date_dimension(dates: DataFrame) -> DataFrame:
    """One row per distinct date of the ``fullDate`` column with calendar parts."""
    d = dates.select("fullDate").distinct()
    parts = calendar_parts(F.col("fullDate"))
    return d.select("fullDate", *[v.alias(k) for k, v in parts.items()])


def dim_date(f: Feeds, as_of=None) -> DataFrame:
    sales = sales_lines(f).select(F.col("saleDate").alias("fullDate"))
    fb = feedback_extract(f, as_of).select(F.col("submissionDate").alias("fullDate"))
    run = f.spark.range(1).select(as_of_date(as_of).alias("fullDate"))
    return date_dimension(sales.unionByName(fb).unionByName(run).filter(F.col("fullDate").isNotNull()))


def product_versions(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Type-2 product dimension: a version per change of cleaned name or category."""
    cats = F.broadcast(categories.select(F.col("categoryId").alias("_cid"), F.col("name").alias("categoryName")))
    states = (products.join(cats, products["categoryId"] == F.col("_cid"), "left")
              .select("productSKU", "changedAt", python_title(strip_all("productName")).alias("productName"),
                      "categoryName"))
    return scd2_versions(states, "productSKU", ["productName", "categoryName"])


def dim_product_scd2(f: Feeds) -> DataFrame:
    return product_versions(f.products, f.categories)


def merge_product_batch(existing: DataFrame, products: DataFrame, categories: DataFrame, as_of=None) -> DataFrame:
    """The product dimension after the catalog's latest states are applied to ``existing``."""
    tracked = ["productName", "categoryName"]
    batch = product_versions(products, categories).filter("isCurrent").select("productSKU", *tracked)
    return scd2_merge(existing, batch, "productSKU", tracked, as_of_date(as_of))


def customer_versions(shoppers: DataFrame) -> DataFrame:
    """Type-2 customer dimension: a version per change of name, email or active flag."""
    return scd2_versions(shoppers, "customerId", ["fullName", "email", "isActive"])


def dim_customer_scd2(f: Feeds) -> DataFrame:
    return customer_versions(f.shoppers).select(
        "customerId", "validFrom", "validTo", "fullName", "email", "isActive", "isCurrent")


def store_dimension(sales: DataFrame, stores: DataFrame) -> DataFrame:
    used = sales.filter(F.col("channel") == "POS").select("storeId").distinct()
    reg = F.broadcast(stores.select(F.col("storeId").cast("int").alias("storeId"), "storeName", "province"))
    return used.join(reg, "storeId")


def dim_store(f: Feeds) -> DataFrame:
    return store_dimension(sales_lines(f), f.stores)


def geography_dimension(sales: DataFrame, default_country: str = DEFAULT_COUNTRY) -> DataFrame:
    return (sales.select("province").filter(F.col("province").isNotNull()).distinct()
            .withColumn("country", F.lit(default_country)))


def dim_geography(f: Feeds, default_country: str = DEFAULT_COUNTRY) -> DataFrame:
    return geography_dimension(sales_lines(f), default_country)


def lookup_dimensions(sales: DataFrame) -> DataFrame:
    """Channel, payment-method and order-status members (lookup, name, type)."""
    spark = sales.sparkSession
    channels = spark.createDataFrame([("channel", n, t) for n, t in CHANNELS], "lookup string, name string, type string")
    pay = (sales.select(F.col("paymentMethod").alias("name")).filter(F.col("name").isNotNull()).distinct()
           .select(F.lit("payment_method").alias("lookup"), "name", F.lit("Electronic").alias("type")))
    status = (sales.select(F.col("orderStatus").alias("name")).filter(F.col("name").isNotNull()).distinct()
              .select(F.lit("order_status").alias("lookup"), "name", F.lit(None).cast("string").alias("type")))
    return channels.unionByName(pay).unionByName(status)


def dim_lookup_values(f: Feeds) -> DataFrame:
    return lookup_dimensions(sales_lines(f))
