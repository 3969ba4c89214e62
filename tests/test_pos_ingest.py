import datetime as dt

from mercato.plans import pos_ingest as P
from mercato.tables import Feeds

POS_SCHEMA = ("fileName string, lineNo int, receivedAt timestamp, transaction_id string, date string, store_id string, "
              "cashier_id string, product_sku string, quantity string, unit_price string, discount_applied string, "
              "total string")

T1 = dt.datetime(2024, 3, 1, 10)
T2 = dt.datetime(2024, 3, 4, 10)


def _feeds(spark, rows):
    # Made-up uploads: two files, the second re-sends transaction 10 and adds odd lines.
    stores = spark.createDataFrame([(1, "Shop 1", "North"), (2, "Shop 2", None)], "storeId bigint, storeName string, province string")
    cashiers = spark.createDataFrame([(11, 1, "A", 1), (12, 2, "B", 2)], "cashierId bigint, storeId bigint, fullName string, userId bigint")
    products = spark.createDataFrame([("PROD-0000001", "bag", 1, T1), ("PROD-0000002", "milk", 2, T1)],
                                     "productSKU string, productName string, categoryId bigint, changedAt timestamp")
    return Feeds(spark, "", {"pos_csv_rows": spark.createDataFrame(rows, POS_SCHEMA), "stores": stores,
                             "cashiers": cashiers, "products": products})


ROWS = [
    ("a.csv", 2, T1, "10", "01/03/2024", "1", "11", "PROD-0000001", "2", "1.50", "0.00", "3.00"),
    ("a.csv", 3, T1, "10", "2024-03-02", "2", "12", "PROD-9999999", "1", "4.00", "0", "4.00"),   # unknown SKU, still line 2
    ("a.csv", 4, T1, "10", "2024-03-01", "1", "11", "PROD-0000002", "1", "4.00", "0.00", "4.00"),
    ("a.csv", 5, T1, "11", "2024-03-01", "7", "11", "PROD-0000001", "1", "1.00", "0.00", "1.00"),  # unknown store
    ("a.csv", 6, T1, "12", "2024-03-01", "1", "99", "PROD-0000001", "1", "1.00", "0.00", "1.00"),  # unknown cashier
    ("a.csv", 7, T1, " ", "2024-03-01", "1", "11", "PROD-0000001", "1", "1.00", "0.00", "1.00"),   # blank id
    ("a.csv", 8, T1, "13", "junk", "1", "1.5", "PROD-0000001", "two", "nan", "-1", "0"),          # many bad fields
    ("a.csv", 9, T1, "14", "2024-03-01", "1", " 11 ", "PROD-0000001", "3", "2.00", None, "6.00"),  # null discount
    ("b.csv", 2, T2, "10", "2024-03-05", "2", "12", "PROD-0000001", "2", "1.50", "0.00", "3.00"),  # re-upload of txn 10
    ("b.csv", 3, T2, "15", "2024-03-05", " 2 ", " 12 ", "PROD-0000002", "1", "2.00", "0.00", "2.00"),
]


def test_accepted_lines_and_numbering(spark):
    f = _feeds(spark, ROWS)
    got = {r["lineId"]: r for r in P.pos_csv_ingest(f).collect()}
    assert sorted(got) == [10001, 10003, 15001]
    assert got[10001]["fileName"] == "a.csv"          # first upload wins
    assert got[10003]["productSKU"] == "PROD-0000002"  # numbering counts the refused SKU line
    assert got[10001]["storeId"] == 1 and got[10001]["cashierId"] == 11
    assert got[10001]["transactionDatetime"] == dt.datetime(2024, 3, 1)  # header from lowest line, day first
    assert got[15001]["storeId"] == 2


def test_lines_are_not_shuffled_by_sku(spark, monkeypatch, capsys):
    f = _feeds(spark, ROWS)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a large catalog
    try:
        lines = P.annotate_lines(f.pos_csv_rows, f.stores, f.cashiers, f.products).select("fileName", "lineNo", "status", "lineId")
        lines.explain()
        assert "hashpartitioning(product_sku" not in capsys.readouterr().out
        few = set(lines.collect())
        monkeypatch.setattr(P, "MOST_UNKNOWN", 0)
        many = P.annotate_lines(f.pos_csv_rows, f.stores, f.cashiers, f.products).select(*lines.columns)
        assert set(many.collect()) == few and len(few) == len(ROWS)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_copies_of_a_line_are_found_where_it_is_numbered(spark, capsys):
    P.pos_csv_ingest(_feeds(spark, ROWS)).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(txnId" in plan and "hashpartitioning(lineId" not in plan


def test_ids_of_a_very_long_transaction_run_into_the_next(spark):
    # Made-up uploads: line 1001 of transaction 1 has the id of the first line of transaction 2.
    line = ("2024-03-01", "1", "11", "PROD-0000001", "1", "1.00", "0.00", "1.00")
    rows = [("a.csv", n, T1, "1", *line) for n in range(1, 1002)] + [("b.csv", 1, T2, "2", *line), ("b.csv", 2, T2, "2", *line)]
    got = {r["lineId"]: (r["posTransactionId"], r["fileName"]) for r in P.pos_csv_ingest(_feeds(spark, rows)).collect()}
    assert len(got) == 1002 and got[2001] == (1, "a.csv") and got[2002] == (2, "b.csv")


def test_counters_add_up(spark):
    f = _feeds(spark, ROWS)
    c = {r["fileName"]: r for r in P.pos_job_counters(f).collect()}
    a = c["a.csv"]
    assert (a["totalRows"], a["errorRows"], a["rejectedRows"], a["validRows"]) == (8, 3, 3, 2)
    for r in c.values():
        assert r["validRows"] + r["rejectedRows"] + r["errorRows"] == r["totalRows"]
    # b.csv line 2 re-sends an already stored lineId: still counted as valid.
    assert (c["b.csv"]["validRows"], c["b.csv"]["rejectedRows"]) == (2, 0)


def test_error_report(spark):
    f = _feeds(spark, ROWS)
    errs = {(r["lineNo"], r["field"]) for r in P.pos_error_report(f).filter("fileName = 'a.csv'").collect()}
    assert (3, "product_sku") in errs
    assert (None, "store_id") in errs and (None, "cashier_id") in errs
    assert (7, "transaction_id") in errs
    assert {(8, f) for f in ("date", "cashier_id", "quantity", "unit_price", "discount_applied", "total")} <= errs
    assert (9, "discount_applied") in errs


def test_assembly_uses_first_stored_header(spark):
    f = _feeds(spark, ROWS)
    t = {r["posTransactionId"]: r for r in P.pos_transaction_assembly(f).collect()}
    assert t[10]["lineCount"] == 2 and t[10]["storeId"] == 1
    assert float(t[10]["grossAmount"]) == 7.0


def test_header_check():
    assert P.missing_columns([" Transaction_ID ", "DATE"]) == sorted(set(P.REQUIRED_COLUMNS) - {"transaction_id", "date"})
    try:
        P.check_header(["a"])
    except ValueError as e:
        assert "transaction_id" in str(e)
    else:
        raise AssertionError("missing columns must be refused")


def test_listing_pages_newest_first(spark):
    f = _feeds(spark, ROWS)
    rows = P.pos_line_listing(f, 1, 2).collect()
    assert [r["lineId"] for r in rows] == [15001, 10003]
    assert rows[1]["productName"] == "milk"
