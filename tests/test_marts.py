import datetime as dt
from decimal import Decimal as Dec

from pyspark.sql import functions as F

from mercato.plans import marts as M

SALES = ("channelName string, channelType string, lineId bigint, saleDate date, productSKU string, productName string, "
         "categoryName string, customerId string, province string, orderStatus string, quantity int, "
         "unitPrice decimal(12,2), discount decimal(12,2), netAmount decimal(14,2)")


def _sales(spark, rows):
    out = []
    for i, (ch, d, sku, name, cat, cust, prov, status, q, price, disc) in enumerate(rows):
        net = Dec(q) * Dec(price) - Dec(disc)
        typ = "In-Store" if ch == "POS" else "E-Commerce"
        out.append((ch, typ, i + 1, d, sku, name, cat, cust, prov, status, q, Dec(price), Dec(disc), net))
    return spark.createDataFrame(out, SALES)


D0 = dt.date(2024, 12, 31)


def test_top5_ties_broken_by_units_then_sku(spark):
    rows = [("POS", D0, f"PROD-{i:07d}", f"P{i}", "C", None, "N", None, u, p, "0") for i, (u, p) in enumerate(
        [(10, "10"), (20, "5"), (5, "20"), (1, "1"), (2, "1"), (2, "1"), (3, "1")])]
    got = [(r["productSKU"], r["revenueRank"]) for r in M.top5_products(_sales(spark, rows)).collect()]
    # 100 / 100 / 100 revenue: more units ranks first; exact ties share a rank.
    assert got == [("PROD-0000001", 1), ("PROD-0000000", 2), ("PROD-0000002", 3), ("PROD-0000006", 4),
                   ("PROD-0000004", 5)]


def test_rolling_windows_have_no_upper_bound(spark):
    rows = [("POS", dt.date(2024, 12, 20), "PROD-0000001", "A", "C", None, "N", None, 1, "5", "0"),
            ("POS", dt.date(2025, 3, 1), "PROD-0000002", "B", "C", None, "N", None, 1, "7", "0"),
            ("POS", dt.date(2024, 12, 25), "PROD-0000003", "C", "C", None, "N", None, 1, "9", "0")]
    got = [r["productSKU"] for r in M.top5_products(_sales(spark, rows), days=7).collect()]
    assert got == ["PROD-0000003", "PROD-0000002"]


def test_turnover_flags(spark):
    rows = [("POS", D0, "S1", "A", "Toys", None, "N", None, 200, "1", "0"),
            ("POS", D0, "S2", "B", "Food", None, "N", None, 1, "1", "0"),
            ("POS", D0, "S3", "C", "Empty", None, "N", None, 5, "1", "0")]
    inv = spark.createDataFrame([("Toys", 100), ("Toys", 100), ("Food", 3), ("Empty", 0)],
                                "categoryName string, stockQuantity int")
    got = {r["category"]: r for r in M.category_turnover(_sales(spark, rows), inv).collect()}
    assert got["Toys"]["turnoverRatio"] == 2.0 and not got["Toys"]["belowThreshold"] and got["Toys"]["label"] == "OK"
    assert got["Food"]["turnoverRatio"] == 0.33 and got["Food"]["belowThreshold"]
    assert got["Food"]["label"] == "⚠ Below 2.0"
    assert got["Empty"]["turnoverRatio"] is None and not got["Empty"]["belowThreshold"]


def test_satisfaction_and_nps(spark):
    fb = spark.createDataFrame([
        ("East", 4, 3, 9), ("East", 3, 4, 6), ("East", None, None, 7), ("West", 1, 1, None), (None, 5, 5, 10),
    ], "province string, productRating int, deliveryRating int, npsScore int")
    got = {r["regionName"]: r for r in M.regional_satisfaction_nps(fb).collect()}
    assert set(got) == {"East", "West"}
    e = got["East"]
    assert e["avgSatisfaction"] == 3.5 and not e["belowThreshold"]       # exactly 3.5 is not flagged
    assert (e["promoters"], e["detractors"], e["passives"]) == (1, 1, 1)
    assert e["npsScore"] == 0.0 and got["West"]["npsScore"] == 0.0       # null score still counts in the denominator


def test_chart_series_dense_and_split(spark):
    rows = [("POS", dt.date(2024, 12, 30), "S", "A", "C", None, "N", None, 1, "2.5", "0"),
            ("ONLINE", dt.date(2024, 12, 30), "S", "A", "C", "c", "N", "COMPLETED", 2, "1.25", "0"),
            ("ONLINE", dt.date(2024, 12, 29), "S", "A", "C", "c", "N", "pending", 2, "1", "0")]
    got = M.channel_chart_series(_sales(spark, rows)).collect()
    assert len(got) == 31 and got[-1]["chartDate"] == dt.date(2025, 1, 1) and got[0]["chartDate"] == dt.date(2024, 12, 2)
    d = {r["chartDate"]: (r["inStore"], r["online"]) for r in got}
    assert d[dt.date(2024, 12, 30)] == (2.5, 2.5) and d[dt.date(2024, 12, 29)] == (0.0, 0.0)


def test_regional_comparison_and_export(spark, tmp_path):
    rows = [("POS", D0, "S", "A", "C", None, None, None, 1, "10", "0"),
            ("ONLINE", D0, "S", "A", "C", "c1", "East", "x", 1, "20.5", "0")]
    fb = spark.createDataFrame([("North", 4, 4, 9)], "province string, productRating int, deliveryRating int, npsScore int")
    left = {r["region"]: r for r in M.store_regional_comparison(_sales(spark, rows), fb).collect()}
    assert set(left) == {"Unknown", "East"} and left["East"]["avgSatisfaction"] is None
    full = {r["region"]: r for r in M.store_regional_comparison(_sales(spark, rows), fb, how="full").collect()}
    assert full["North"]["revenue"] == 0.0 and full["North"]["avgSatisfaction"] == 4.0
    path = str(tmp_path / "export")
    M.write_single_csv(M.regional_export_rows(M.store_regional_comparison(_sales(spark, rows), fb)), path)
    files = [p for p in (tmp_path / "export").iterdir() if p.suffix == ".csv"]
    assert len(files) == 1
    lines = files[0].read_text(encoding="utf-8").splitlines()
    assert lines[0] == ",".join(M.EXPORT_HEADER)
    assert "East,20.5,1,1,1,," in lines


def test_kpis_and_segments(spark):
    rows = [("ONLINE", D0, "S", "A", "C", "c1", "E", "x", 1, "10", "0")] * 10 + \
           [("ONLINE", D0, "S", "A", "C", "c2", "E", "x", 1, "4", "0")] * 5 + \
           [("POS", D0, "S", "A", "C", None, "E", None, 1, "1.01", "0")]
    k = M.kpi_summary(_sales(spark, rows)).first()
    assert (k["totalTransactions"], k["uniqueCustomers"], k["totalUnitsSold"]) == (16, 2, 16)
    assert k["avgOrderValue"] == round((100 + 20 + 1.01) / 16 + 1e-12, 2)
    seg = {r["segment"]: r for r in M.customer_segments(_sales(spark, rows)).collect()}
    assert seg["High Value"]["totalCustomers"] == 1 and seg["Mid Value"]["avgOrderValue"] == 4.0
    empty = M.overview_cards(_sales(spark, [])).first()
    assert tuple(empty) == (0.0, 0, 0, 0.0)
