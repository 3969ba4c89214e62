from mercato import jobs
from mercato.plans import marts, online_ingest, warehouse


def test_rows_loaded_count_the_last_published_attempt(spark):
    rows = [("a", 1, "2024-01-01", [("factSales", 5)]), ("a", 2, "2024-01-02", [("factSales", 7), ("factSales", None), ("more", 1)]),
            ("a", 2, "2024-01-02", [("factSales", 7), ("factSales", None), ("more", 1)]), ("a", 3, None, [("factSales", 9)]),
            ("b", 1, None, [("factSales", 9)])]
    frame = spark.createDataFrame(rows, "runId string, attempt int, day string, tables array<struct<tableName:string,rowsLoaded:bigint>>")
    got = {(r["runId"], r["tableName"]): r["rowsLoaded"] for r in warehouse.rows_loaded(
        frame.selectExpr("runId", "attempt", "cast(day as timestamp) as publishedAt", "tables")).collect()}
    assert got["a", "factSales"] == 7 and got["a", "more"] == 1 and got["a", "dimDate"] == 0
    assert len(got) == len(warehouse.TABLES) + 1


def test_export_keeps_blanks_at_the_edges(spark, tmp_path):
    rows = spark.createDataFrame([("East", 1), ("East ", 2), ("  ", 3)], "region string, revenue int")
    path = marts.write_single_csv(rows, str(tmp_path / "out"))
    read = spark.read.option("header", True).csv(path)
    assert sorted(r["region"] for r in read.collect()) == ["  ", "East", "East "]


def test_page_counters_add_up(spark, sf_small):
    rows = jobs.online_page_counters(spark, sf_small).collect()
    assert rows and all(r["validOrders"] + r["errorOrders"] == r["pageOrders"] for r in rows)


def test_product_batch_is_applied_once(spark, sf_small):
    rows = jobs.dim_product_scd2_merge(spark, sf_small).collect()
    current = [r["productSKU"] for r in rows if r["isCurrent"]]
    assert len(current) == len(set(current)) == len({r["productSKU"] for r in rows})


def test_oversized_amounts_are_refused(spark):
    # A made-up page whose second line has a price beyond the staging column.
    line = "struct<lineId:string,onlineOrderId:string,productSKU:string,quantity:string,unitPrice:string,discountApplied:string,totalAmount:string>"
    order = ("1", "CUST-000001", "2024-01-01T10:00:00Z", "N", "pending", "Card",
             [("1", "1", "P", "1", "2.00", "0.00", "2.00"), ("2", "1", "P", "1", "123456789.00", "0.00", "2.00")])
    pages = spark.createDataFrame([(1, 1, "2024-02-01", [order])], "pollId bigint, page int, day string, data array<struct<"
                                  "onlineOrderId:string,customerId:string,orderDatetime:string,shippingProvince:string,"
                                  f"orderStatus:string,paymentMethod:string,lines:array<{line}>>>")
    pages = pages.selectExpr("pollId", "page", "cast(day as timestamp) as fetchedAt", "data")
    assert [r["lineId"] for r in online_ingest.order_lines(online_ingest.valid_orders(pages)).collect()] == [1]
