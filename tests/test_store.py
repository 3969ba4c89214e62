import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from mercato.plans import warehouse


def day(n):
    return dt.date(2024, 1, n)


def dated(spark, *days, text="old"):
    return spark.createDataFrame([(day(n), f"{text}{n}") for n in days], "day date, text string")


def texts(frame):
    return sorted(r["text"] for r in frame.collect())


def files(root):
    return {p: p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}


def test_changes_between_versions(spark, tmp_path):
    def frame(rows):
        return spark.createDataFrame(rows, "id int, b string, A int, amount int")

    old = frame([(1, "x", 1, 5), (2, "x", None, 5), (3, "x", 1, 5), (4, None, 1, 5)])
    new = frame([(1, "x", 1, 5), (2, "X", 1, 7), (4, None, 1, 5), (5, "n", 1, 3)])
    got = warehouse.version_changes(old, new, F.col("id").cast("string"), "t", "amount").collect()
    assert sorted((r["rowId"], r["change"], r["changedColumns"], int(r["netAmountChange"])) for r in got) == [
        ("2", "changed", ["A", "amount", "b"], 2), ("3", "removed", [], -5), ("5", "added", [], 3)]
    assert warehouse.version_changes(old, old, F.col("id").cast("string"), "t").isEmpty()
