import datetime as dt
import re
from decimal import Decimal as Dec

import pytest
from pyspark.sql import functions as F

from mercato.plans import sales_analysis as A

SALES = ("channelName string, sourceTransactionId string, saleDate date, productSKU string, productName string, "
         "categoryName string, customerId string, province string, quantity int, netAmount decimal(14,2)")


def day(month, d=1):
    return dt.date(2024, month, d)


@pytest.fixture(scope="module")
def sales(spark):
    rows = [("POS", "1", day(1), "A", "a", "Toys", None, "East", 2, Dec(10)),
            ("POS", "1", day(1), "B", "b", "Food", None, "East", 1, Dec(5)),
            ("POS", "1", day(1), "A", "a", "Toys", None, "East", 1, Dec(5)),
            ("Online", "1", day(1, 31), "A", "a", "Toys", "c1", "West", 1, Dec(4)),
            ("Online", "2", day(3), "B", "b", "Food", "c1", "West", 1, Dec(6)),
            ("Online", "3", day(3, 2), "B", "b", "Food", "c1", "East", 1, Dec("6.01")),
            ("Online", "4", day(1, 5), "C", "c", "Food", "c2", "West", 3, Dec(9)),
            ("POS", "2", day(12, 31), "A", "a", "Toys", None, "East", 60, Dec(1))]
    return spark.createDataFrame(rows, SALES)


def rows(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_cohorts(sales):
    got = rows(A.customer_cohorts(sales), "cohortMonth", "monthsSince")
    assert set(got) == {(day(1), 0), (day(1), 2)}
    assert tuple(got[day(1), 0])[2:] == (2, 2, 1.0, 13.0) and tuple(got[day(1), 2])[2:] == (2, 1, 0.5, 12.01)


def test_pairs(sales):
    (pair,) = A.product_pairs(sales).collect()
    assert tuple(pair) == ("A", "B", 1, 3, 3, pytest.approx(6 / 9))


def test_version_sales(spark, sales):
    versions = spark.createDataFrame([("A", day(1, 15), day(2), "first", "Toys"), ("A", day(2), None, "second", None)],
                                     "productSKU string, validFrom date, validTo date, productName string, categoryName string")
    got = rows(A.product_version_sales(sales, versions), "productSKU", "validFrom")
    assert tuple(got["A", day(1, 15)])[2:] == ("first", "Toys", 3, 4, 19.0)
    assert tuple(got["A", day(2)])[2:] == ("second", None, 1, 60, 1.0)
    assert got["B", None]["productName"] == "b" and len(got) == 4


def test_reorder_plan(spark, sales):
    stock = spark.createDataFrame(
        [(1, "A", "a", "Toys", 10, 15, True), (2, "A", "a", "Toys", -3, 5, True), (3, "B", "b", "Food", 1, 2, True),
         (4, "B", "b", "Food", 5, 2, False)],
        "inventoryId bigint, productSKU string, productName string, categoryName string, stockQuantity int, "
        "reorderThreshold int, isBelowReorder boolean")
    got = rows(A.reorder_plan(sales, stock), "inventoryId")
    assert tuple(got[1,])[-3:] == (5, 60, 5.0) and tuple(got[2,])[-3:] == (8, 60, 0.0) and tuple(got[3,])[-3:] == (1, 0, None)
    assert len(got) == 3


def test_filtered_dashboard(sales):
    got = rows(A.filtered_dashboard(sales), "country", "region", "category")
    assert tuple(got[None, None, None])[3:] == (46.01, 8, 2, 70, 5.75)
    assert tuple(got[None, "West", "Food"])[3:] == (15.0, 2, 2, 4, 7.5)
    for country, region, category in got:
        chosen = A.chosen_sales(sales, country=country, region=region, category=category)
        assert chosen.count() == got[country, region, category]["totalTransactions"]
    (none,) = A.filtered_dashboard(sales, "2030-01-01").collect()
    assert tuple(none) == (None, None, None, None, 0, 0, None, None)


def test_sales_of_product_versions_are_added_up_without_a_sort(spark, capsys):
    day = dt.date(2024, 5, 1)
    sales = spark.createDataFrame([("A", day, 2, "Old", "Food"), ("A", day, 1, "Old", "Food"), ("B", day, 1, "x", "Food"), ("B", day, 4, "y", "Food")],
                                  "productSKU string, saleDate date, quantity int, productName string, categoryName string").withColumn(
                                      "netAmount", F.col("quantity").cast("decimal(14,2)"))
    versions = spark.createDataFrame([("A", dt.date(2024, 1, 1), "New", "Food")],
                                     "productSKU string, validFrom date, productName string, categoryName string")
    found = A.product_version_sales(sales, versions)
    found.explain()
    assert not re.search(r"SortAggregate\(key=\[productSKU#\d+, saleDate", capsys.readouterr().out)
    rows = {r["productSKU"]: (r["productName"], r["transactions"], r["unitsSold"], r["revenue"]) for r in found.collect()}
    assert rows["A"] == ("New", 2, 3, 3.0) and rows["B"][1:] == (2, 5, 5.0) and found.count() == 2
