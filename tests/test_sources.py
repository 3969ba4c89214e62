import json

from mercato.plans import pos_ingest
from mercato.sources import feedback_feed, order_feed, pos_csv
from mercato.tables import Feeds


HEADER = "transaction_id,date,store_id,cashier_id,product_sku,quantity,unit_price,discount_applied,total"


def test_csv_files_feed_the_ingest(spark, tmp_path):
    d = tmp_path / "uploads"
    d.mkdir()
    # Made-up uploads: reordered header with an extra column, and one lacking columns.
    (d / "a.csv").write_text(
        " Store_ID ,transaction_id,date,cashier_id,product_sku,quantity,unit_price,discount_applied,total,extra\n"
        "1,10,2024-03-01,11,PROD-0000001,2,1.50,0.00,3.00,x\n"
        "1,10,2024-03-01,11,PROD-0000001,1,,0.00,3.00,x\n", encoding="utf-8")
    (d / "b.csv").write_text("transaction_id,date\n1,2024-01-01\n", encoding="utf-8")
    rows = pos_csv.read_uploads(spark, str(d))
    got = sorted((r["lineNo"], r["store_id"], r["unit_price"]) for r in rows.collect())
    assert got == [(2, "1", "1.50"), (3, "1", None)]
    refused = pos_csv.refused_uploads(pos_csv.read_files(spark, str(d))).collect()
    assert len(refused) == 1 and "store_id" in refused[0]["missing"]
    stores = spark.createDataFrame([(1, "S", "N")], "storeId bigint, storeName string, province string")
    cashiers = spark.createDataFrame([(11, 1, "A", 1)], "cashierId bigint, storeId bigint, fullName string, userId bigint")
    products = spark.createDataFrame([("PROD-0000001", "bag", 1, None)],
                                     "productSKU string, productName string, categoryId bigint, changedAt timestamp")
    f = Feeds(spark, "", {"pos_csv_rows": rows, "stores": stores, "cashiers": cashiers, "products": products})
    assert [r["lineId"] for r in pos_ingest.pos_csv_ingest(f).collect()] == [10001]


def test_upload_lines():
    line = "1,d,1,2,P,1,2.00,0.00,2.00"
    wide = ",".join(f"x{i}" for i in range(80))
    assert pos_csv.read_upload(f"{wide},{HEADER}\n{',' * 80}{line}")[2] == [line.split(",")]
    assert pos_csv.read_upload(f'\ufeff{HEADER}\r\n\r\n  \n"a ""b"",\r\nc",d"e"\r\n')[2] == [
        ['a "b",\r\nc', 'd"e"', *[None] * 7]]
    assert pos_csv.read_upload(None)[0] == pos_csv.read_upload("\n \n")[0] == "has no header"
    assert pos_csv.read_upload(f'{HEADER}\n"open,\n{line}')[0] == "ends inside quotes"
    assert pos_csv.read_upload(f"{HEADER}\n{line},more")[0] == "has a line with more fields than the header"
    assert pos_csv.read_upload(HEADER.replace("total", "sum"))[:2] == ("lacks required columns", ["total"])
    assert pos_csv.read_upload(HEADER) == (None, [], [])


def test_upload_preview(spark):
    rows = spark.createDataFrame([(1, f'{HEADER.upper()}, "Extra" \n\n1,"a,b",c\r\n  \n'), (2, "")], "uploadId bigint, content string")
    got = {r["uploadId"]: r for r in pos_csv.preview(rows).collect()}
    assert got[1]["headers"] == [*HEADER.split(","), "extra"] and got[1]["missingColumns"] == []
    assert got[1]["previewRows"] == [["1", "a", "b", "c"], [""]] and got[1]["dataLines"] == 2
    assert got[2]["headers"] == [""] and len(got[2]["missingColumns"]) == 9 and got[2]["previewRows"] == []


def test_order_pages_and_deliveries(spark, tmp_path):
    root = tmp_path / "pages" / "pollId=7"
    root.mkdir(parents=True)
    page = {"page": 1, "limit": 100, "totalOrders": 1, "totalPages": 1, "data": [
        {"onlineOrderId": "1", "customerId": "CUST-000001", "orderDatetime": "2024-01-01 10:00:00",
         "shippingProvince": "N", "orderStatus": "pending", "paymentMethod": "Card", "lines": []}]}
    (root / "1.json").write_text(json.dumps(page))
    p = order_feed.read_pages(spark, str(tmp_path / "pages")).collect()
    assert p[0]["pollId"] == 7 and p[0]["fetchedAt"] is not None and len(p[0]["data"]) == 1
    fb = tmp_path / "fb"
    fb.mkdir()
    r = {"responseId": 1, "customerId": "CUST-000001", "submissionDate": "2024-01-01", "npsScore": 9}
    (fb / "flat.json").write_text(json.dumps([r, dict(r, responseId=2)]))
    (fb / "paged.json").write_text(json.dumps({"data": [dict(r, responseId=3)], "totalPages": 1}))
    got = sorted(x["responseId"] for x in feedback_feed.read_deliveries(spark, str(fb)).collect())
    assert got == [1, 2, 3]
