"""Analyses over the loaded sales fact: purchases by customer cohort, products
bought together, sales by the product version of their day, stock to reorder,
and headline figures for every choice of the dashboard's filters.

``sales`` is the wide sales fact (``facts.wide_sales_fact``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import rounded_mean
from ..session import as_of_date, run_dir
from .dims import DEFAULT_COUNTRY


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Per month of first purchase and months since then: customers who buy, and what they spend.

    Sales are first added up per customer and month, so all later steps see few rows."""
    months = (sales.filter(F.col("customerId").isNotNull())
              .groupBy("customerId", F.trunc("saleDate", "month").alias("month")).agg(F.sum("netAmount").alias("spent")))
    first = months.groupBy("customerId").agg(F.min("month").alias("cohortMonth"))
    since = F.months_between("month", "cohortMonth").cast("int")
    active = (months.join(first, "customerId").groupBy("cohortMonth", since.alias("monthsSince"))
              .agg(F.count(F.lit(1)).alias("activeCustomers"), F.sum("spent").cast("double").alias("revenue")))
    # every customer of a cohort buys in its first month
    sizes = active.filter("monthsSince = 0").select("cohortMonth", F.col("activeCustomers").alias("cohortSize"))
    return active.join(sizes, "cohortMonth").select(
        "cohortMonth", "monthsSince", "cohortSize", "activeCustomers",
        (F.col("activeCustomers") / F.col("cohortSize")).alias("retention"), "revenue")


def product_pairs(sales: DataFrame) -> DataFrame:
    """Products that share a basket, and how much more often than by chance (``lift``).

    A basket is one transaction or order.  Its products are gathered in an array, and
    pairs come from the array; one upload or order bounds its length."""
    baskets = sales.groupBy("channelName", "sourceTransactionId").agg(F.array_sort(F.collect_set("productSKU")).alias("skus"))
    folder = run_dir(sales.sparkSession, "baskets")
    baskets.select("skus").write.parquet(folder)
    baskets = sales.sparkSession.read.parquet(folder)
    single = baskets.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    later = F.explode(F.expr("slice(skus, place + 2, size(skus))"))
    pairs = (baskets.filter(F.size("skus") > 1).select("skus", F.posexplode("skus").alias("place", "skuA"))
             .select("skuA", later.alias("skuB")).groupBy("skuA", "skuB").agg(F.count(F.lit(1)).alias("basketsTogether")))
    total = float(baskets.count())
    both = (pairs.join(single.select(F.col("sku").alias("skuA"), F.col("n").alias("basketsA")), "skuA")
            .join(single.select(F.col("sku").alias("skuB"), F.col("n").alias("basketsB")), "skuB"))
    chance = F.col("basketsA").cast("double") * F.col("basketsB")
    return both.select("skuA", "skuB", "basketsTogether", "basketsA", "basketsB",
                       (F.col("basketsTogether") * F.lit(total) / chance).alias("lift"))


def product_version_sales(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Sales under the name and category that a product had on the day of sale.

    Sales are added up per product and day before they meet the ``versions`` (the
    type-2 product dimension).  Sales before the first version belong to it, and
    those of products without versions keep the name and category of the sale."""
    # Names are keys here, as choosing one of them would need all sales sorted.
    days = sales.groupBy("productSKU", "saleDate", F.col("productName").alias("soldName"), F.col("categoryName").alias("soldCategory")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("quantity").alias("units"), F.sum("netAmount").alias("net"))
    history = versions.groupBy("productSKU").agg(F.array_sort(F.collect_list(
        F.struct("validFrom", "productName", "categoryName"))).alias("history"))
    started = F.filter("history", lambda v: v["validFrom"] <= F.col("saleDate"))
    version = F.coalesce(F.try_element_at(started, F.lit(-1)), F.get("history", F.lit(0)))
    known = F.col("history").isNotNull()
    dated = days.join(history, "productSKU", "left").select(
        "productSKU", "transactions", "units", "net", version["validFrom"].alias("validFrom"),
        F.when(known, version["productName"]).otherwise(F.col("soldName")).alias("productName"),
        F.when(known, version["categoryName"]).otherwise(F.col("soldCategory")).alias("categoryName"))
    named = dated.groupBy("productSKU", "validFrom", "productName", "categoryName").agg(
        F.sum("transactions").alias("transactions"), F.sum("units").alias("units"), F.sum("net").alias("net"))
    return named.groupBy("productSKU", "validFrom").agg(
        F.first("productName").alias("productName"), F.first("categoryName").alias("categoryName"),
        F.sum("transactions").alias("transactions"), F.sum("units").cast("bigint").alias("unitsSold"),
        F.sum("net").cast("double").alias("revenue"))


def reorder_plan(sales: DataFrame, inventory: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Stock below its reorder threshold, with the units sold in the ``days`` before the
    run date and the days that the stock lasts at this pace (null if nothing was sold).

    ``inventory`` is the inventory extract."""
    today = as_of_date(as_of)
    sold = (sales.filter((F.col("saleDate") >= F.date_sub(today, days)) & (F.col("saleDate") < today))
            .groupBy("productSKU").agg(F.sum("quantity").cast("bigint").alias("sold")))
    units = F.coalesce("sold", F.lit(0)).cast("bigint")
    lasts = F.greatest("stockQuantity", F.lit(0)) / (units / F.lit(float(days)))
    return (inventory.filter("isBelowReorder").join(sold, "productSKU", "left").select(
        "inventoryId", "productSKU", "productName", "categoryName", "stockQuantity", "reorderThreshold",
        (F.col("reorderThreshold") - F.col("stockQuantity")).alias("shortfall"), units.alias("unitsSold30d"),
        F.when(units > 0, lasts).alias("daysLeft")))


def chosen_sales(sales: DataFrame, date_from=None, date_to=None, country: str | None = None, region: str | None = None,
                 category: str | None = None, default_country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The sales that the dashboard's filters leave; any mart takes the result.

    Dates are inclusive, values are compared as exact text, and None doesn't filter."""
    if date_from is not None:
        sales = sales.filter(F.col("saleDate") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        sales = sales.filter(F.col("saleDate") <= F.lit(date_to).cast("date"))
    if country is not None:
        sales = sales.filter(F.lit(country == default_country))
    if region is not None:
        sales = sales.filter(F.col("province") == region)
    return sales if category is None else sales.filter(F.col("categoryName") == category)


def filtered_dashboard(sales: DataFrame, date_from=None, date_to=None, default_country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Headline figures for every choice of country, region and category; null is no choice.

    Sales are first added up per customer, region and category, so that the eight ways
    to group them multiply few rows.  Without sales, the row without a choice remains."""
    small = chosen_sales(sales, date_from, date_to).groupBy("province", "categoryName", "customerId").agg(
        F.sum("netAmount").alias("net"), F.count("netAmount").alias("amounts"), F.count(F.lit(1)).alias("rows"),
        F.sum("quantity").alias("units"))
    keys = small.select(F.lit(default_country).alias("country"), F.col("province").alias("region"),
                        F.col("categoryName").alias("category"), "customerId", "net", "amounts", "rows", "units")
    choices = keys.cube("country", "region", "category").agg(
        F.grouping_id().alias("open"), F.sum("net").alias("net"), F.sum("amounts").alias("amounts"),
        F.sum("rows").alias("rows"), F.count_distinct("customerId").alias("uniqueCustomers"), F.sum("units").alias("units"))
    none = keys.agg(F.sum("net").alias("net"), F.sum("amounts").alias("amounts"), F.sum("rows").alias("rows"),
                    F.count_distinct("customerId").alias("uniqueCustomers"), F.sum("units").alias("units"))
    text = F.lit(None).cast("string")
    every = choices.filter("open < 7").drop("open").unionByName(none.select(
        text.alias("country"), text.alias("region"), text.alias("category"), "*"))
    return every.select(
        "country", "region", "category", F.col("net").cast("double").alias("totalRevenue"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("totalTransactions"), "uniqueCustomers",
        F.col("units").cast("bigint").alias("totalUnitsSold"), rounded_mean(F.col("net"), F.col("amounts"), 2).alias("avgOrderValue"))
