"""Dashboard marts over the sales and feedback facts.

Each mart takes the *wide* sales fact (the loaded fact rows plus product name
and category, see ``facts.wide_sales_fact``) or the feedback fact and returns
an aggregated DataFrame.  Money is summed in decimal and converted to double
only at the end; means are exact (``functions.numeric``) before rounding.
Rankings never use a single-partition window over unbounded rows: top-k
marts use a bounded top-k, full rankings the range-partitioned rank of
``operators.ranking``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import exact_ratio, mean_of, plain_number, rounded_mean
from ..operators.ranking import competition_rank, small_rank, top_k_with_ties
from ..session import as_of_date, checkpoint_df

DEFAULT_STATUSES = ("completed",)
TURNOVER_THRESHOLD = 2.0
SATISFACTION_THRESHOLD = 3.5

# Customer segments by transaction count: (minimum count, name), highest first.
SEGMENTS = ((10, "High Value"), (5, "Mid Value"), (0, "Low Value"))


def _dbl(c):
    return c.cast("double")


# ---------------------------------------------------------------- sales KPIs

def kpi_summary(sales: DataFrame) -> DataFrame:
    return sales.agg(
        _dbl(F.sum("netAmount")).alias("totalRevenue"),
        F.count(F.lit(1)).alias("totalTransactions"),
        F.count_distinct("customerId").alias("uniqueCustomers"),
        F.sum("quantity").cast("bigint").alias("totalUnitsSold"),
        mean_of("netAmount", 2).alias("avgOrderValue"))


def overview_cards(sales: DataFrame) -> DataFrame:
    k = kpi_summary(sales)
    return k.select(F.coalesce("totalRevenue", F.lit(0.0)).alias("totalRevenue"),
                    F.coalesce("totalTransactions", F.lit(0)).cast("bigint").alias("totalTransactions"),
                    F.coalesce("uniqueCustomers", F.lit(0)).cast("bigint").alias("uniqueCustomers"),
                    F.coalesce("avgOrderValue", F.lit(0.0)).alias("avgOrderValue"))


def daily_revenue(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("saleDate")
            .agg(_dbl(F.sum("netAmount")).alias("dailyRevenue"), F.count(F.lit(1)).alias("transactions"))
            .orderBy("saleDate"))


def _completed(statuses: Sequence[str]) -> F.Column:
    wanted = [s.lower() for s in statuses]
    return F.col("orderStatus").isNull() | F.lower("orderStatus").isin(wanted)


def _channel_day_measures(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sales.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("quantity") * F.col("unitPrice") - F.col("discount")).alias("_rev"),
        F.sum("discount").alias("_disc"))


def daily_revenue_by_channel(sales: DataFrame, as_of=None, statuses: Sequence[str] = DEFAULT_STATUSES) -> DataFrame:
    """Completed-sale revenue per day and channel from 30 days before the run date on."""
    recent = sales.filter((F.col("saleDate") >= F.date_sub(as_of_date(as_of), 30)) & _completed(statuses))
    agg = _channel_day_measures(recent, ["saleDate", "channelName", "channelType"])
    return agg.select("saleDate", "channelName", "channelType", "transactions",
                      _dbl(F.col("_rev")).alias("dailyRevenue"), _dbl(F.col("_disc")).alias("totalDiscount"))


def channel_split_30d(sales: DataFrame, as_of=None, statuses: Sequence[str] = DEFAULT_STATUSES) -> DataFrame:
    recent = sales.filter((F.col("saleDate") >= F.date_sub(as_of_date(as_of), 30)) & _completed(statuses))
    agg = _channel_day_measures(recent, ["channelType"])
    return (agg.select("channelType", _dbl(F.col("_rev")).alias("revenue"), "transactions")
            .orderBy(F.col("revenue").desc(), "channelType"))


def channel_chart_series(sales: DataFrame, as_of=None, statuses: Sequence[str] = DEFAULT_STATUSES) -> DataFrame:
    """31 dense days ending at the run date; in-store and online revenue per day."""
    d = as_of_date(as_of)
    recent = sales.filter((F.col("saleDate") >= F.date_sub(d, 30)) & _completed(statuses))
    online = F.lower(F.concat_ws("\n", "channelName", "channelType")).contains("online")
    per_day = recent.groupBy("saleDate").agg(
        F.sum(F.when(~online, F.col("quantity") * F.col("unitPrice") - F.col("discount"))).alias("_in"),
        F.sum(F.when(online, F.col("quantity") * F.col("unitPrice") - F.col("discount"))).alias("_on"))
    days = sales.sparkSession.range(1).select(
        F.explode(F.sequence(F.date_sub(d, 30), d)).alias("chartDate"))
    j = days.join(per_day, days["chartDate"] == per_day["saleDate"], "left")
    return (j.select("chartDate",
                     _dbl(F.round(F.coalesce("_in", F.lit(0)), 2)).alias("inStore"),
                     _dbl(F.round(F.coalesce("_on", F.lit(0)), 2)).alias("online"))
            .orderBy("chartDate"))


def monthly_revenue_trend(sales: DataFrame, as_of=None) -> DataFrame:
    month = F.trunc("saleDate", "month")
    done = sales.filter(month < F.trunc(as_of_date(as_of), "month"))
    agg = done.groupBy(month.alias("monthStart")).agg(
        _dbl(F.sum("netAmount")).alias("monthlyRevenue"), F.count(F.lit(1)).alias("transactions"))
    return (agg.select("monthStart", F.date_format("monthStart", "MMM yyyy").alias("monthLabel"),
                       "monthlyRevenue", "transactions").orderBy("monthStart"))


def weekly_summary(sales: DataFrame) -> DataFrame:
    """Groups by calendar year and ISO week number of the sale date."""
    return (sales.groupBy(F.year("saleDate").alias("year"), F.weekofyear("saleDate").alias("week"))
            .agg(F.min("saleDate").alias("weekStart"), F.max("saleDate").alias("weekEnd"),
                 _dbl(F.sum("netAmount")).alias("weeklyRevenue"), F.count(F.lit(1)).alias("transactions"),
                 F.count_distinct("customerId").alias("uniqueCustomers"),
                 F.sum("quantity").cast("bigint").alias("unitsSold"),
                 mean_of("netAmount", 2).alias("avgOrderValue")))


def latest_weeks(sales: DataFrame, n: int = 10) -> DataFrame:
    return weekly_summary(sales).orderBy(F.col("year").desc(), F.col("week").desc()).limit(n)


# ------------------------------------------------------------------ products

def _product_groups(sales: DataFrame) -> DataFrame:
    return sales.groupBy("productName", "categoryName").agg(
        F.sum("netAmount").alias("_rev"),
        F.sum("quantity").cast("bigint").alias("totalUnitsSold"),
        F.count(F.lit(1)).alias("totalTransactions"),
        mean_of("unitPrice", 2).alias("avgUnitPrice"))


def _product_columns(df: DataFrame) -> DataFrame:
    return df.select("productName", "categoryName", _dbl(F.col("_rev")).alias("totalRevenue"), "totalUnitsSold",
                     "totalTransactions", "avgUnitPrice", "revenueRank")


def product_revenue_rank(sales: DataFrame) -> DataFrame:
    """Revenue, units and competition rank per (product name, category)."""
    # One row per product name: kept, since ranking reads them twice.
    ranked = competition_rank(checkpoint_df(_product_groups(sales)), [("_rev", True)], "revenueRank")
    return _product_columns(ranked)


def top10_products(sales: DataFrame, k: int = 10) -> DataFrame:
    top = top_k_with_ties(checkpoint_df(_product_groups(sales)), [("_rev", True)], k, "revenueRank")
    return _product_columns(top).orderBy("revenueRank", "productName", "categoryName")


def product_sales_velocity(sales: DataFrame) -> DataFrame:
    """Units, distinct active days and units per active day per product.
    Two-level aggregation: (product, day) first, then product."""
    per_day = sales.groupBy("productName", "categoryName", "saleDate").agg(
        F.sum("quantity").alias("_u"), F.sum("netAmount").alias("_r"))
    agg = per_day.groupBy("productName", "categoryName").agg(
        F.sum("_u").cast("bigint").alias("totalUnitsSold"), F.count(F.lit(1)).alias("activeSalesDays"),
        F.sum("_r").alias("_rev"))
    return agg.select("productName", "categoryName", "totalUnitsSold", "activeSalesDays",
                      rounded_mean(F.col("totalUnitsSold"), F.col("activeSalesDays"), 2).alias("avgUnitsPerDay"),
                      _dbl(F.col("_rev")).alias("totalRevenue"))


def top5_products(sales: DataFrame, days: int | None = None, as_of=None, n: int = 5) -> DataFrame:
    """Top products by revenue (ties on revenue broken by units, then SKU),
    optionally over the last ``days`` days.  The rank counts SKUs with a
    greater (revenue, units) pair; all of them precede a top-n row, so the
    rank is computed on the top-n rows alone."""
    s = sales if days is None else sales.filter(F.col("saleDate") >= F.date_sub(as_of_date(as_of), days))
    per_sku = s.groupBy("productSKU").agg(
        F.first("productName").alias("productName"), F.first("categoryName").alias("categoryName"),
        F.sum("netAmount").alias("_rev"), F.sum("quantity").cast("bigint").alias("unitsSold"))
    top = per_sku.orderBy(F.col("_rev").desc(), F.col("unitsSold").desc(), "productSKU").limit(n)
    ranked = small_rank(top, [("_rev", True), ("unitsSold", True)], "revenueRank")
    return (ranked.select("productSKU", "productName", "categoryName", _dbl(F.col("_rev")).alias("totalRevenue"),
                          "unitsSold", "revenueRank").orderBy("revenueRank", "productSKU"))


def category_revenue(sales: DataFrame) -> DataFrame:
    agg = sales.groupBy("categoryName").agg(F.sum("netAmount").alias("_rev"),
                                            F.sum("quantity").cast("bigint").alias("totalUnitsSold"))
    return (agg.orderBy(F.col("_rev").desc(), "categoryName")
            .select("categoryName", _dbl(F.col("_rev")).alias("totalRevenue"), "totalUnitsSold"))


def product_cards(sales: DataFrame) -> DataFrame:
    g = _product_groups(sales)
    return g.agg(F.coalesce(F.sum("totalUnitsSold"), F.lit(0)).cast("bigint").alias("unitsSold"),
                 F.count(F.lit(1)).alias("activeProducts"),
                 F.count_distinct("categoryName").alias("categories"))


def category_turnover(sales: DataFrame, inventory: DataFrame, threshold: float = TURNOVER_THRESHOLD) -> DataFrame:
    """Units sold per category over the category's mean stock quantity.

    ``inventory`` holds the snapshot rows with their ``categoryName``."""
    sold = sales.groupBy(F.col("categoryName").alias("category")).agg(
        F.sum("quantity").cast("bigint").alias("unitsSold"))
    stock = inventory.groupBy(F.col("categoryName").alias("category")).agg(
        F.sum("stockQuantity").alias("_s"), F.count("stockQuantity").alias("_n"))
    j = sold.join(stock, "category")
    ratio = exact_ratio(F.col("unitsSold") * F.col("_n"), F.col("_s"))
    below = F.coalesce(ratio < F.lit(threshold), F.lit(False))
    label = F.when(below, F.lit(f"⚠ Below {threshold:.1f}")).otherwise(F.lit("OK"))
    return j.select("category", "unitsSold", rounded_mean(F.col("_s"), F.col("_n"), 2).alias("avgInventory"),
                    F.round(ratio, 2).cast("double").alias("turnoverRatio"),
                    F.lit(float(threshold)).alias("threshold"), below.alias("belowThreshold"),
                    label.alias("label"))


# ------------------------------------------------------------------- regions

def _region_sales(sales: DataFrame) -> DataFrame:
    return sales.groupBy(F.col("province").alias("regionName")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("quantity").cast("bigint").alias("unitsSold"),
        F.sum("netAmount").alias("_rev"), mean_of("netAmount", 2).alias("avgOrderValue"),
        F.count_distinct("customerId").alias("uniqueCustomers"))


def regional_comparison(sales: DataFrame) -> DataFrame:
    r = _region_sales(sales)
    return r.select("regionName", "transactions", "unitsSold", _dbl(F.col("_rev")).alias("revenue"),
                    "avgOrderValue", "uniqueCustomers")


def regional_satisfaction_nps(feedback: DataFrame, threshold: float = SATISFACTION_THRESHOLD) -> DataFrame:
    fb = feedback.filter(F.col("province").isNotNull())
    nps = F.col("npsScore")
    agg = fb.groupBy(F.col("province").alias("regionName")).agg(
        F.count(F.lit(1)).alias("feedbackCount"),
        F.sum("productRating").alias("_sp"), F.count("productRating").alias("_np"),
        F.sum("deliveryRating").alias("_sd"), F.count("deliveryRating").alias("_nd"),
        F.count_if(nps >= 9).alias("promoters"), F.count_if(nps <= 6).alias("detractors"),
        F.count_if(nps.between(7, 8)).alias("passives"))
    mp, md = exact_ratio(F.col("_sp"), F.col("_np")), exact_ratio(F.col("_sd"), F.col("_nd"))
    sat = (mp + md) / 2
    score = exact_ratio((F.col("promoters") - F.col("detractors")) * 100, F.col("feedbackCount"))
    return agg.select("regionName", "feedbackCount", F.round(sat, 2).cast("double").alias("avgSatisfaction"),
                      F.round(mp, 2).cast("double").alias("avgProductRating"),
                      F.round(md, 2).cast("double").alias("avgDeliveryRating"),
                      F.round(score, 1).cast("double").alias("npsScore"),
                      "promoters", "detractors", "passives",
                      F.coalesce(sat < F.lit(threshold), F.lit(False)).alias("belowThreshold"))


def store_regional_comparison(sales: DataFrame, feedback: DataFrame, how: str = "left") -> DataFrame:
    """Sales per region beside the region's satisfaction and NPS.  ``how='full'``
    also lists regions that only have feedback (sales measures 0)."""
    if how not in ("left", "full"):
        raise ValueError("how must be 'left' or 'full'")
    s = (_region_sales(sales.withColumn("province", F.coalesce("province", F.lit("Unknown"))))
         .select(F.col("regionName").alias("region"), "_rev", "unitsSold", "transactions", "uniqueCustomers"))
    sat = regional_satisfaction_nps(feedback).select(F.col("regionName").alias("region"), "avgSatisfaction",
                                                     "npsScore")
    j = s.join(sat, "region", how)
    zero = (lambda c, t: F.coalesce(F.col(c), F.lit(0)).cast(t)) if how == "full" else (lambda c, t: F.col(c).cast(t))
    return j.select("region", zero("_rev", "double").alias("revenue"), zero("unitsSold", "bigint").alias("unitsSold"),
                    zero("transactions", "bigint").alias("transactions"),
                    zero("uniqueCustomers", "bigint").alias("uniqueCustomers"), "avgSatisfaction", "npsScore")


# Header of the regional comparison export, in file order.
EXPORT_HEADER = ("region", "revenue", "units_sold", "transactions", "unique_customers", "avg_satisfaction",
                 "nps_score")


def regional_export_rows(comparison: DataFrame) -> DataFrame:
    """The comparison as text columns named and ordered like the export header."""
    def num(c):
        return plain_number(F.col(c))
    return comparison.select(
        F.col("region").alias("region"), num("revenue").alias("revenue"),
        F.col("unitsSold").cast("string").alias("units_sold"), F.col("transactions").cast("string").alias("transactions"),
        F.col("uniqueCustomers").cast("string").alias("unique_customers"),
        num("avgSatisfaction").alias("avg_satisfaction"), num("npsScore").alias("nps_score"))


def write_single_csv(rows: DataFrame, path: str) -> str:
    """Write ``rows`` as one UTF-8 CSV file with header (null -> empty field);
    returns the folder holding the part file.  The rows are regional
    aggregates (one per province), so one writer task suffices."""
    (rows.coalesce(1).write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
     .option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def read_export(spark, path: str) -> DataFrame:
    schema = ", ".join(f"`{c}` string" for c in EXPORT_HEADER)
    return spark.read.option("header", True).schema(schema).csv(path)


def regional_cards(sales: DataFrame) -> DataFrame:
    r = _region_sales(sales)
    return r.agg(_dbl(F.coalesce(F.sum("_rev"), F.lit(0))).alias("totalRevenue"),
                 F.count(F.lit(1)).alias("activeProvinces"),
                 F.min_by("regionName", F.struct(-F.col("_rev"), F.col("regionName"))).alias("topProvince"))


# ----------------------------------------------------------------- customers

def _customer_groups(sales: DataFrame) -> DataFrame:
    return (sales.filter(F.col("customerId").isNotNull()).groupBy("customerId").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("quantity").cast("bigint").alias("unitsSold"),
        F.sum("netAmount").alias("_rev"), F.count("netAmount").alias("_n")))


def customer_segments(sales: DataFrame) -> DataFrame:
    c = _customer_groups(sales)
    seg = None
    for lo, name in SEGMENTS:
        cond = F.col("transactions") >= lo
        seg = F.when(cond, name) if seg is None else seg.when(cond, name)
    per = c.withColumn("segment", seg).withColumn("_mean", exact_ratio(F.col("_rev"), F.col("_n")))
    agg = per.groupBy("segment").agg(
        F.count(F.lit(1)).alias("totalCustomers"), F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("_rev").alias("_rev"), F.sum("_mean").alias("_sm"), F.count("_mean").alias("_cm"),
        F.sum("unitsSold").cast("bigint").alias("unitsSold"))
    return agg.select("segment", "totalCustomers", "transactions", _dbl(F.col("_rev")).alias("revenue"),
                      F.round(F.col("_sm") / F.col("_cm").cast("decimal(20,0)"), 2).cast("double").alias("avgOrderValue"),
                      "unitsSold")


def customer_performance(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer: transactions, units, revenue, mean order value, with the
    customer's current name (``customers``: current dimension rows)."""
    c = _customer_groups(sales)
    names = customers.filter("isCurrent").select("customerId", "fullName")
    return (c.join(names, "customerId", "left")
            .select("customerId", "fullName", "transactions", "unitsSold", _dbl(F.col("_rev")).alias("revenue"),
                    rounded_mean(F.col("_rev"), F.col("_n"), 2).alias("avgOrderValue")))


def top15_customers(sales: DataFrame, customers: DataFrame, n: int = 15) -> DataFrame:
    return (customer_performance(sales, customers)
            .orderBy(F.col("revenue").desc(), "customerId").limit(n))


def customer_cards(sales: DataFrame) -> DataFrame:
    c = _customer_groups(sales)
    return c.agg(F.count(F.lit(1)).alias("customers"),
                 _dbl(F.coalesce(F.sum("_rev"), F.lit(0))).alias("customerRevenue"),
                 F.coalesce(rounded_mean(F.sum("transactions"), F.count(F.lit(1)), 1), F.lit(0.0)).alias("avgTransactions"))


def filter_value_lists(geography: DataFrame, products: DataFrame) -> DataFrame:
    """Values of the country, region and category filters."""
    country = geography.select(F.lit("country").alias("filterName"), F.col("country").alias("value"))
    region = geography.select(F.lit("region").alias("filterName"), F.col("province").alias("value"))
    cat = products.filter("isCurrent").select(F.lit("category").alias("filterName"), F.col("categoryName").alias("value"))
    return country.unionByName(region).unionByName(cat).filter(F.col("value").isNotNull()).distinct()
