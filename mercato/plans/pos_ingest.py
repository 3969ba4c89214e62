"""Point-of-sale upload ingestion.

Every uploaded CSV line is checked on its own (all nine fields present, ids
and numbers well formed, date parseable).  Valid lines of one file group into
transactions by ``transaction_id``; the lowest line number gives the header
(store, cashier, time).  A transaction is refused whole when its store, else
its cashier, is unknown; within kept transactions a line with an unknown SKU
is refused.  Accepted lines get ``lineId = transaction_id * 1000 + n`` where
``n`` numbers the transaction's valid lines by line number, and the first
file (by upload time, then name) that carries a ``lineId`` wins.

Plan shape: one shuffle by transaction, in which lines are numbered, get their header and
meet their copies from other files; broadcast lookups of the fixed store and cashier registers
and of the unknown SKUs (very many of them: one join against the catalog's distinct SKUs).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import decimal_text, pos_timestamp, whole_number
from ..functions.text import strip_all
from ..operators.dedup import keep_first
from ..operators.paging import page
from ..tables import Feeds

REQUIRED_COLUMNS = (
    "transaction_id", "date", "store_id", "cashier_id", "product_sku",
    "quantity", "unit_price", "discount_applied", "total",
)

# The largest amount that a staging table holds.
MAX_AMOUNT = "99999999.99"

# The largest quantity times unit price that the sales fact holds.
MAX_GROSS = "999999999999.99"

# Unknown SKUs up to which every task gets a copy of them all.
MOST_UNKNOWN = 200_000

# Lines of a transaction whose ids are its own; those of longer ones run into the ids of the next.
OWN_IDS = 1000

# Upload order: files are applied by upload time, then by name.
FILE_ORDER = ("receivedAt", "fileName")

ERROR_COLUMNS = ("fileName", "lineNo", "transaction_id", "field", "error")


def missing_columns(columns) -> list[str]:
    """Required CSV columns absent from a header (case and edge spaces ignored)."""
    have = {str(c).strip().lower() for c in columns}
    return sorted(c for c in REQUIRED_COLUMNS if c not in have)


def check_header(columns) -> None:
    """Refuse an upload whose header lacks required columns, naming them."""
    missing = missing_columns(columns)
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def _parse(rows: DataFrame) -> DataFrame:
    """Trim each field once, parse the trimmed text, then derive one error
    text per field (null when the field keeps its rule)."""
    c = F.col
    trimmed = rows.select(
        "fileName", "lineNo", "receivedAt", *REQUIRED_COLUMNS,
        *[strip_all(x).alias(f"t_{x}") for x in ("transaction_id", "store_id", "product_sku", "date")])
    typed = trimmed.select(
        "*",
        whole_number("t_transaction_id", strip=False).alias("txnId"),
        whole_number("store_id").alias("storeNum"),
        whole_number("cashier_id").alias("cashierNum"),
        pos_timestamp("t_date", strip=False).alias("ts"),
        whole_number("quantity", "int").alias("qty"),
        decimal_text("unit_price").alias("price"),
        decimal_text("discount_applied").alias("disc"),
        decimal_text("total").alias("tot"),
        decimal_text("cashier_id").alias("_cashierDec"),
        decimal_text("quantity").alias("_qtyDec"),
    )

    def required(name):
        return F.when(c(name).isNull(), "is required")

    def whole(name, value, looks, positive_msg):
        return (required(name).when(value.isNull() & looks.isNotNull(), "must be a whole number")
                .when(value.isNull(), "is not a valid number").when(value <= 0, positive_msg))

    def number(name, value, bad, msg):
        return required(name).when(value.isNull(), "is not a valid number").when(bad, msg)

    largest_id, largest_amount = F.lit((2**63 - 1) // 1000 - 1), F.lit(MAX_AMOUNT).cast("decimal(10,2)")
    errors = {
        "transaction_id": required("transaction_id").when(c("t_transaction_id") == "", "must not be blank")
        .when(c("txnId").isNull(), "must be a whole number").when(c("txnId") > largest_id, "is too large"),
        "date": required("date").when(c("ts").isNull(), "is not a recognised date"),
        "store_id": required("store_id").when(c("t_store_id") == "", "must not be blank"),
        "cashier_id": whole("cashier_id", c("cashierNum"), c("_cashierDec"), "must be a positive integer"),
        "product_sku": required("product_sku").when(c("t_product_sku") == "", "must not be blank"),
        "quantity": whole("quantity", c("qty"), c("_qtyDec"), "must be greater than 0")
        .when(c("qty") * c("price") > F.lit(MAX_GROSS).cast("decimal(14,2)"), "is too large for the unit price"),
        "unit_price": number("unit_price", c("price"), c("price") <= 0, "must be greater than 0")
        .when(c("price") > largest_amount, "is too large"),
        "discount_applied": number("discount_applied", c("disc"), c("disc") < 0, "must not be negative")
        .when(c("disc") > largest_amount, "is too large"),
        "total": number("total", c("tot"), c("tot") <= 0, "must be greater than 0")
        .when(c("tot") > largest_amount, "is too large"),
    }
    checked = typed.select(
        "fileName", "lineNo", "receivedAt", "transaction_id", "product_sku", "txnId", "storeNum", "cashierNum",
        "ts", "qty", "price", "disc", "tot", *[e.alias(f"e_{f}") for f, e in errors.items()])
    valid = None
    for f in errors:
        ok = c(f"e_{f}").isNull()
        valid = ok if valid is None else valid & ok
    field_errors = F.filter(
        F.array(*[F.when(c(f"e_{f}").isNotNull(), F.struct(F.lit(f).alias("field"), c(f"e_{f}").alias("error")))
                  for f in errors]), lambda x: x.isNotNull())
    return checked.select("fileName", "lineNo", "receivedAt", "transaction_id", "product_sku", "txnId", "storeNum",
                          "cashierNum", "ts", "qty", "price", "disc", "tot",
                          F.when(~valid, field_errors).alias("fieldErrors"), valid.alias("lineValid"))


def numbered_lines(rows: DataFrame, stores: DataFrame, cashiers: DataFrame, together: bool = False) -> DataFrame:
    """Every uploaded line with its parse and validity, numbered within its transaction,
    and whether the store and cashier of the transaction are known.

    With ``together``, the lines of a transaction are dealt to one task, whatever files they
    are from, and invalid lines, which belong to none, have any number as ``txnId``."""
    parsed = _parse(rows)
    if together:
        anywhere = F.xxhash64("fileName", "lineNo")
        parsed = parsed.withColumn("txnId", F.when(F.col("lineValid"), F.col("txnId")).otherwise(anywhere)).repartition("txnId")

    # Number valid lines within (file, transaction) and take the header from
    # the lowest valid line number; invalid lines sort into their own groups.
    w = Window.partitionBy("txnId", "lineValid", "fileName").orderBy("lineNo")
    numbered = parsed.select(
        "*",
        F.when(F.col("lineValid"), F.row_number().over(w)).alias("lineNum"),
        F.when(F.col("lineValid"), F.first("storeNum").over(w)).alias("hdrStore"),
        F.when(F.col("lineValid"), F.first("cashierNum").over(w)).alias("hdrCashier"),
        F.when(F.col("lineValid"), F.first("ts").over(w)).alias("hdrTs"),
        F.when(F.col("lineValid"), F.first("lineNo").over(w)).alias("hdrLineNo"),
    )
    # Fixed-size registers (40 stores, 400 cashiers): broadcast lookups.
    known_stores = F.broadcast(stores.select(F.col("storeId").alias("_sid"), F.lit(True).alias("storeKnown")))
    known_cashiers = F.broadcast(cashiers.select(F.col("cashierId").alias("_cid"), F.lit(True).alias("cashierKnown")))
    return (numbered.join(known_stores, F.col("hdrStore") == F.col("_sid"), "left")
            .join(known_cashiers, F.col("hdrCashier") == F.col("_cid"), "left").drop("_sid", "_cid"))


def with_products(numbered: DataFrame, products: DataFrame, uploaded: DataFrame) -> DataFrame:
    """``numbered`` lines with their acceptance outcome, looked up in the catalog.

    Unknown SKUs are mistakes and mostly few, however large the catalog is.  So they are
    found first, among those of the ``uploaded`` lines, which are cheap to read, and the
    lines need no shuffle to be compared with them."""
    skus = products.select(F.col("productSKU").alias("_sku")).distinct()
    unknown = uploaded.select(F.col("product_sku").alias("_sku")).distinct().join(skus, "_sku", "left_anti")
    if unknown.limit(MOST_UNKNOWN + 1).count() > MOST_UNKNOWN:
        # Dealt out once more after the distinct, so that adaptive execution may split a best seller's lines.
        known_skus = skus.withColumn("skuKnown", F.lit(True)).repartition("_sku")
        return _with_status(numbered.join(known_skus, F.col("product_sku") == F.col("_sku"), "left").drop("_sku"))
    known = F.when(F.col("_sku").isNull() & F.col("product_sku").isNotNull(), True)
    return _with_status(numbered.join(F.broadcast(unknown), F.col("product_sku") == F.col("_sku"), "left")
                        .withColumn("skuKnown", known).drop("_sku"))


def _with_status(lines: DataFrame) -> DataFrame:
    """``status`` is one of ``error`` (line breaks a field rule), ``store`` or
    ``cashier`` (its transaction was refused), ``sku`` (unknown product) or
    ``accepted``."""
    status = (F.when(~F.col("lineValid"), "error")
              .when(F.col("storeKnown").isNull(), "store")
              .when(F.col("cashierKnown").isNull(), "cashier")
              .when(F.col("skuKnown").isNull(), "sku")
              .otherwise("accepted"))
    return lines.withColumn("status", status).withColumn(
        "lineId", F.when(F.col("status") == "accepted", F.col("txnId") * 1000 + F.col("lineNum")))


def annotate_lines(rows: DataFrame, stores: DataFrame, cashiers: DataFrame, products: DataFrame) -> DataFrame:
    """Every uploaded line with its parse, validity and acceptance outcome."""
    return with_products(numbered_lines(rows, stores, cashiers), products, rows)


def _annotated(f: Feeds) -> DataFrame:
    return annotate_lines(f.pos_csv_rows, f.stores, f.cashiers, f.products)


def accepted_lines(annotated: DataFrame, keys: Sequence[str] = ("lineId",)) -> DataFrame:
    """Staging lines: one row per accepted ``lineId`` from the first file carrying it.

    ``keys`` may name ``posTransactionId`` too if no two transactions share a line id."""
    acc = annotated.filter(F.col("status") == "accepted").select(
        "lineId",
        F.col("txnId").alias("posTransactionId"),
        F.col("hdrStore").cast("int").alias("storeId"),
        F.col("hdrCashier").cast("int").alias("cashierId"),
        F.col("hdrTs").alias("transactionDatetime"),
        F.col("product_sku").alias("productSKU"),
        F.col("qty").alias("quantity"),
        F.col("price").cast("decimal(10,2)").alias("unitPrice"),
        F.col("disc").cast("decimal(10,2)").alias("discountApplied"),
        F.col("tot").cast("decimal(10,2)").alias("totalAmount"),
        "fileName", "receivedAt",
    )
    return keep_first(acc, keys, [*FILE_ORDER]).select(*acc.drop("receivedAt").columns)


def share_ids(rows: DataFrame) -> bool:
    """Whether transactions may share line ids, as one of them has too many lines in an upload."""
    transaction = F.xxhash64("fileName", whole_number(strip_all("transaction_id"), strip=False))
    sizes = rows.groupBy(transaction.alias("_transaction")).agg(F.count(F.lit(1)).alias("_lines"))
    return not sizes.filter(F.col("_lines") > OWN_IDS).isEmpty()


def ingested_lines(f: Feeds) -> DataFrame:
    """The staging lines of all uploads.  Copies of a line are of one transaction, so they are found where it is numbered."""
    together = not share_ids(f.pos_csv_rows)
    numbered = numbered_lines(f.pos_csv_rows, f.stores, f.cashiers, together)
    return accepted_lines(with_products(numbered, f.products, f.pos_csv_rows), ["posTransactionId", "lineId"] if together else ["lineId"])


def stored_headers(annotated: DataFrame) -> DataFrame:
    """Staging transaction headers: first stored header per transaction id
    (transactions refused for store or cashier are never stored)."""
    hdr = annotated.filter(F.col("status").isin("accepted", "sku")).select(
        F.col("txnId").alias("posTransactionId"),
        F.col("hdrStore").cast("int").alias("storeId"),
        F.col("hdrCashier").cast("int").alias("cashierId"),
        F.col("hdrTs").alias("transactionDatetime"),
        "receivedAt", "fileName", "lineNo",
    )
    return keep_first(hdr, ["posTransactionId"], [*FILE_ORDER, "lineNo"]).drop("receivedAt", "fileName", "lineNo")


def pos_csv_ingest(f: Feeds) -> DataFrame:
    return ingested_lines(f)


def error_report(annotated: DataFrame) -> DataFrame:
    """One row per refused field of an invalid line, per refused transaction
    (store or cashier, no line number) and per unknown-SKU line."""
    line_errs = (annotated.filter(~F.col("lineValid"))
                 .select("fileName", "lineNo", "transaction_id", F.explode("fieldErrors").alias("e"))
                 .select("fileName", "lineNo", "transaction_id", "e.field", "e.error"))
    txn_refused = (annotated.filter(F.col("status").isin("store", "cashier"))
                   .groupBy("fileName", "txnId", "status")
                   .agg(F.first("hdrStore").alias("s"), F.first("hdrCashier").alias("c"))
                   .select("fileName", F.lit(None).cast("int").alias("lineNo"),
                           F.col("txnId").cast("string").alias("transaction_id"),
                           F.concat(F.col("status"), F.lit("_id")).alias("field"),
                           F.when(F.col("status") == "store", F.concat(F.lit("Store "), F.col("s").cast("string"), F.lit(" does not exist")))
                           .otherwise(F.concat(F.lit("Cashier "), F.col("c").cast("string"), F.lit(" does not exist"))).alias("error")))
    sku = (annotated.filter(F.col("status") == "sku")
           .select("fileName", "lineNo", F.col("txnId").cast("string").alias("transaction_id"),
                   F.lit("product_sku").alias("field"),
                   F.concat(F.lit("Product "), F.col("product_sku"), F.lit(" does not exist")).alias("error")))
    return line_errs.unionByName(txn_refused).unionByName(sku)


def pos_error_report(f: Feeds) -> DataFrame:
    return error_report(_annotated(f))


def job_counters(annotated: DataFrame) -> DataFrame:
    """Per file: total, valid, rejected and error lines (valid + rejected + error = total)."""
    s = F.col("status")
    return (annotated.groupBy("fileName")
            .agg(F.count(F.lit(1)).alias("totalRows"),
                 F.count_if(s == "error").alias("errorRows"),
                 F.count_if(s.isin("store", "cashier", "sku")).alias("rejectedRows"))
            .select("fileName", F.lit("completed").alias("status"), "totalRows",
                    (F.col("totalRows") - F.col("errorRows") - F.col("rejectedRows")).alias("validRows"),
                    "rejectedRows", "errorRows"))


def pos_job_counters(f: Feeds) -> DataFrame:
    return job_counters(_annotated(f))


def transaction_assembly(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """One header per transaction with line count and amounts of its stored lines."""
    agg = lines.groupBy("posTransactionId").agg(
        F.count(F.lit(1)).alias("lineCount"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("quantity") * F.col("unitPrice")).cast("decimal(24,2)").alias("grossAmount"),
        F.sum("discountApplied").cast("decimal(24,2)").alias("discount"),
        F.sum("totalAmount").cast("decimal(24,2)").alias("totalAmount"),
    )
    return agg.join(headers, "posTransactionId").select(
        "posTransactionId", "storeId", "cashierId", "transactionDatetime",
        "lineCount", "units", "grossAmount", "discount", "totalAmount")


def pos_transaction_assembly(f: Feeds) -> DataFrame:
    ann = _annotated(f)
    return transaction_assembly(accepted_lines(ann), stored_headers(ann))


def pos_line_listing(f: Feeds, page_no: int = 1, page_size: int = 20) -> DataFrame:
    """A page of stored lines, newest line id first, with the transaction
    header and the SKU's current (uncleaned) product name.  The page is cut
    before the lookups, so the joins touch at most one page of rows."""
    from .catalog import current_products
    ann = _annotated(f)
    lines = page(accepted_lines(ann), [F.col("lineId").desc()], page_no, page_size)
    hdr = stored_headers(ann)
    names = current_products(f.products).select("productSKU", "productName")
    out = (lines.drop("storeId", "cashierId", "transactionDatetime")
           .join(hdr, "posTransactionId", "left")
           .join(names, "productSKU", "left"))
    return out.select("lineId", "posTransactionId", "storeId", "cashierId", "transactionDatetime",
                      "productSKU", "productName", "quantity", "unitPrice", "discountApplied",
                      "totalAmount").orderBy(F.col("lineId").desc())
