import datetime as dt

from pyspark.sql import functions as F

from mercato.plans import feedback_ingest as FB
from mercato.plans import online_ingest as O
from mercato.tables import Feeds

LINE = "struct<lineId:string,onlineOrderId:string,productSKU:string,quantity:string,unitPrice:string,discountApplied:string,totalAmount:string>"
ORDER = (f"struct<onlineOrderId:string,customerId:string,orderDatetime:string,shippingProvince:string,"
         f"orderStatus:string,paymentMethod:string,lines:array<{LINE}>>")
PAGES = (f"pollId bigint, fetchedAt timestamp, page int, limit int, totalOrders int, totalPages int, data array<{ORDER}>")

F1 = dt.datetime(2024, 2, 1, 12)
F2 = dt.datetime(2024, 2, 2, 12)


def _line(lid, oid, sku="PROD-0000001", q="1", p="5.00", d="0.00", t="5.00"):
    return (lid, oid, sku, q, p, d, t)


def _order(oid, cust, ts, status, lines, prov="North", pay="Card"):
    return (oid, cust, ts, prov, status, pay, lines)


def _feeds(spark):
    # Made-up feed: order 1 fetched twice (status moves on), odd orders and lines.
    p1 = (1, F1, 1, 100, 4, 1, [
        _order("1", "CUST-000001", "2024-01-31 10:00:00", "pending", [_line("1", "1"), _line("2", "1", q="0")]),
        _order("2", "CUST-999999", "2024-01-31T10:00:00Z", "Processing", [_line("3", "2", sku="PROD-7777777")]),
        _order("x", "CUST-000001", "2024-01-31 10:00:00", "pending", [_line("4", "x")]),
        _order("3", "CUST-000001", "2024-03-01 10:00:00", "pending", [_line("5", "3")]),   # after fetch time
        _order("4", "CUST-000002", "2024-01-30 10:00:00", "pending", None),
    ])
    p2 = (2, F2, 1, 100, 1, 1, [
        _order("1", "CUST-000002", "2024-01-31 11:00:00.000000+00:00", "delivered", [_line("1", "1"), _line("6", "1")]),
    ])
    p3 = (3, F2, 2, 100, 0, 0, [])
    pages = spark.createDataFrame([p1, p2, p3], PAGES)
    shoppers = spark.createDataFrame([("CUST-000001", 1, "Ann", "a@x", True, F1), ("CUST-000002", 2, "Bo", None, True, F1)],
                                     "customerId string, userId bigint, fullName string, email string, isActive boolean, changedAt timestamp")
    products = spark.createDataFrame([("PROD-0000001", "bag", 1, F1)], "productSKU string, productName string, categoryId bigint, changedAt timestamp")
    surveys = spark.createDataFrame([
        (1, "CUST-000001", 1, "2024-02-03", 9, 10, 5, 4, "ok", F2),
        (1, "CUST-000001", 1, "2024-02-03", 9, 10, 5, 4, "ok", F2),          # exact copy
        (2, "CUST-000002", 999, "2024-02-03T10:00:00", 5, 5, 3, 3, " ", F2),  # unknown order -> null
        (3, "CUST-000001", None, "2024-02-30", 5, 5, 3, 3, None, F2),          # invalid date
        (4, "cust-000001", None, "2024-02-03", 5, 5, 3, 3, None, F2),          # unknown customer
        (5, "CUST-999999", None, "2024-02-03", 5, 5, 3, 3, None, F2),          # stub customer
        (6, "CUST-000001", None, "2025-06-01", 5, 5, 3, 3, None, F2),          # future
    ], "responseId bigint, customerId string, onlineOrderId bigint, submissionDate string, satisfactionScore int, "
       "npsScore int, productRating int, deliveryRating int, freeTextComments string, fetchedAt timestamp")
    return Feeds(spark, "", {"order_pages": pages, "shoppers": shoppers, "products": products,
                             "survey_responses": surveys})


def test_flatten_keeps_orders_without_lines(spark):
    rows = O.order_feed_flatten(_feeds(spark)).collect()
    assert len(rows) == 8
    no_lines = [r for r in rows if r["onlineOrderId"] == "4"]
    assert len(no_lines) == 1 and no_lines[0]["linePos"] is None and no_lines[0]["lineId"] is None


def test_order_upsert_keeps_first_customer_and_latest_state(spark):
    got = {r["onlineOrderId"]: r for r in O.online_order_ingest(_feeds(spark)).collect()}
    assert sorted(got) == [1, 2, 4]
    assert got[1]["customerId"] == "CUST-000001" and got[1]["orderStatus"] == "delivered"
    assert got[1]["orderDatetime"] == dt.datetime(2024, 1, 31, 11)
    assert got[1]["lastFetchedAt"] == F2
    assert got[2]["orderStatus"] == "Processing"


def test_lines_first_valid_occurrence(spark):
    got = sorted(r["lineId"] for r in O.online_order_lines(_feeds(spark)).collect())
    assert got == [1, 3, 6]


def test_inferred_members(spark):
    f = _feeds(spark)
    assert [r["customerId"] for r in O.inferred_customers(f).collect()] == ["CUST-999999"]
    prods = O.inferred_products(f).collect()
    assert [(r["productSKU"], r["productName"], r["categoryId"]) for r in prods] == [("PROD-7777777", "PROD-7777777", 0)]


def test_feedback_rules_and_summary(spark):
    f = _feeds(spark)
    got = {r["responseId"]: r for r in FB.feedback_ingest(f).collect()}
    assert sorted(got) == [1, 2, 5]
    assert got[2]["onlineOrderId"] is None and got[1]["onlineOrderId"] == 1
    s = FB.feedback_ingest_summary(f).first()
    assert (s["total"], s["created"], s["skipped"], s["errors"]) == (7, 3, 1, 3)
