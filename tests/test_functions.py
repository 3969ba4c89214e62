import datetime as dt

from pyspark.sql import functions as F

from mercato.functions import iso_date, pos_timestamp, python_title, strip_all, whole_number, decimal_text


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_title_case_like_python(spark):
    vals = ["t-shirt", "o'brien 3d", "  MIXED case\t", "élan vital", "x"]
    got = _one(spark, vals, lambda c: python_title(strip_all(c)))
    assert got == [v.strip().title() for v in vals]


def test_strip_all_kinds_of_space(spark):
    assert _one(spark, ["\t a b \n", "  ", None], strip_all) == ["a b", "", None]


def test_whole_numbers(spark):
    got = _one(spark, ["12", " 12 ", "1.5", "abc", "-3", "0", "", None, "99999999999999999999"], whole_number)
    assert got == [12, 12, None, None, -3, 0, None, None, None]


def test_decimals_reject_nan(spark):
    got = _one(spark, ["4.50", "nan", "inf", "abc", " -4.00 "], decimal_text)
    assert [None if g is None else float(g) for g in got] == [4.5, None, None, None, -4.0]


def test_pos_date_chain(spark):
    vals = ["2024-06-01", "01/06/2024", "06/25/2024", "2024-01-04T09:45:11", "2024-01-04 09:45:11.123456",
            "2024-01-07T21:21:11Z", "2024-01-13T19:49:31.000000+02:00", "nonsense", "2024", "31/02/2024"]
    got = _one(spark, vals, pos_timestamp)
    assert got[0] == dt.datetime(2024, 6, 1)
    assert got[1] == dt.datetime(2024, 6, 1)          # day first wins
    assert got[2] == dt.datetime(2024, 6, 25)         # month first as fallback
    assert got[3] == dt.datetime(2024, 1, 4, 9, 45, 11)
    assert got[4] == dt.datetime(2024, 1, 4, 9, 45, 11, 123456)
    assert got[5] == dt.datetime(2024, 1, 7, 21, 21, 11)
    assert got[6] == dt.datetime(2024, 1, 13, 17, 49, 31)  # offset applied, stored as UTC
    assert got[7:] == [None, None, None]


def test_iso_date_keeps_written_date(spark):
    got = _one(spark, ["2024-02-30", "2024-03-01T23:30:00-05:00", "31/12/2024", "", None, "2024-12-31"], iso_date)
    assert got == [None, dt.date(2024, 3, 1), None, None, None, dt.date(2024, 12, 31)]
