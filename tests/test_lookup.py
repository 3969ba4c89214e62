import datetime as dt

import pytest
from pyspark.sql import functions as F

from mercato.operators import lookup
from mercato.plans import extract
from mercato.tables import feeds


@pytest.fixture
def large(spark):
    """Joins as with tables that Spark itself would not copy to the executors."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_sales_lines_are_not_shuffled_by_product(spark, sf_small, large, capsys, monkeypatch):
    f = feeds(spark, sf_small)
    lacking = [r[0] for r in extract.sales_lines(f).filter("channel = 'ONLINE'").select("productSKU").distinct().limit(3).collect()]
    stubs = f.categories.limit(1).withColumns({"categoryId": F.lit(0).cast(f.categories.schema["categoryId"].dataType), "name": F.lit("Uncategorised")})
    f = f.with_tables(products=f.products.filter(~F.col("productSKU").isin(lacking)), categories=f.categories.unionByName(stubs))
    lines = extract.sales_lines(f)
    lines.explain()
    assert "SortMergeJoin [productSKU" not in capsys.readouterr().out
    few = set(lines.collect())
    assert {(r["channel"], r["categoryName"]) for r in few if r["productSKU"] in lacking} == {("ONLINE", "Uncategorised")}
    monkeypatch.setattr(lookup, "MOST_COPIED", 0)
    assert set(extract.sales_lines(f).collect()) == few
