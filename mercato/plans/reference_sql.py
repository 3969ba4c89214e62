"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the feed tables registered as views
under their own names, with the session time zone set to UTC.  The queries
are written independently of the Spark plans (window functions and ``IN``
subqueries where the plans use aggregations and joins) and serve as the
tests' second opinion.
"""

from __future__ import annotations

# Text helpers inlined below: strip edge white space, whole numbers, ISO and
# day-first / month-first dates.
_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _whole(x: str, t: str = "BIGINT") -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS {t}) END)"


def _dec(x: str) -> str:
    return f"TRY_CAST({_strip(x)} AS DECIMAL(30,8))"


def _iso(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{_ISO}') THEN TRY_CAST({s} AS TIMESTAMPTZ)::TIMESTAMP END)"


def _pos_ts(x: str) -> str:
    s = _strip(x)
    return f"COALESCE({_iso(x)}, try_strptime({s}, '%d/%m/%Y'), try_strptime({s}, '%m/%d/%Y'))"


def _blank(x: str) -> str:
    return f"({x} IS NULL OR {_strip(x)} = '')"


def _title(x: str) -> str:
    """Python-style title case: upper after any non-letter, lower elsewhere."""
    return (f"array_to_string(list_transform(generate_series(1, length({x})), lambda i: CASE WHEN i = 1 OR NOT "
            f"regexp_full_match(substr({x}, i - 1, 1), '\\p{{L}}') THEN upper(substr({x}, i, 1)) "
            f"ELSE lower(substr({x}, i, 1)) END), '')")


def _round_mean(total: str, count: str, places: int) -> str:
    """Exact mean rounded half away from zero (integer arithmetic on ``total``
    scaled to an integer beforehand by the caller)."""
    k = 10 ** places
    return (f"(CASE WHEN {count} > 0 THEN sign({total}) * floor((2 * {k} * abs({total}) + {count}) "
            f"// (2 * {count})) / {k}.0 END)::DOUBLE")


POS_CTES = f"""
pos_typed AS (
  SELECT fileName, lineNo, receivedAt, transaction_id, product_sku,
    {_whole('transaction_id')} AS txn, {_whole('store_id')} AS store, {_whole('cashier_id')} AS cashier,
    {_whole('quantity', 'INTEGER')} AS qty, {_dec('unit_price')} AS price, {_dec('discount_applied')} AS disc,
    {_dec('total')} AS tot, {_pos_ts('date')} AS ts,
    (transaction_id IS NOT NULL AND date IS NOT NULL AND store_id IS NOT NULL AND cashier_id IS NOT NULL
     AND product_sku IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
     AND discount_applied IS NOT NULL AND total IS NOT NULL
     AND NOT {_blank('transaction_id')} AND NOT {_blank('store_id')} AND NOT {_blank('product_sku')}) AS present
  FROM pos_csv_rows),
pos_valid AS (
  SELECT * FROM pos_typed
  WHERE present AND txn IS NOT NULL AND cashier > 0 AND qty > 0 AND price > 0 AND disc >= 0 AND tot > 0
    AND ts IS NOT NULL),
pos_num AS (
  SELECT *, row_number() OVER w AS n, first_value(store) OVER w AS h_store,
    first_value(cashier) OVER w AS h_cashier, first_value(ts) OVER w AS h_ts
  FROM pos_valid WINDOW w AS (PARTITION BY fileName, txn ORDER BY lineNo)),
pos_kept_txn AS (
  SELECT * FROM pos_num
  WHERE h_store IN (SELECT storeId FROM stores) AND h_cashier IN (SELECT cashierId FROM cashiers)),
pos_acc AS (
  SELECT *, txn * 1000 + n AS lineId FROM pos_kept_txn WHERE product_sku IN (SELECT productSKU FROM products)),
pos_lines AS (
  SELECT lineId, txn AS posTransactionId, h_store::INTEGER AS storeId, h_cashier::INTEGER AS cashierId,
    h_ts AS transactionDatetime, product_sku AS productSKU, qty AS quantity, price::DECIMAL(10,2) AS unitPrice,
    disc::DECIMAL(10,2) AS discountApplied, tot::DECIMAL(10,2) AS totalAmount, fileName
  FROM (SELECT *, row_number() OVER (PARTITION BY lineId ORDER BY receivedAt, fileName) AS rk FROM pos_acc)
  WHERE rk = 1)"""

ONLINE_CTES = f"""
ord AS (
  SELECT pollId, page, fetchedAt, generate_subscripts(data, 1) AS orderPos, unnest(data) AS o FROM order_pages),
ord_typed AS (
  SELECT pollId, page, fetchedAt, orderPos, o.customerId AS customerId, o.shippingProvince AS shippingProvince,
    o.orderStatus AS orderStatus, o.paymentMethod AS paymentMethod, o.lines AS lines,
    {_whole('o.onlineOrderId')} AS oid, {_iso('o.orderDatetime')} AS ots,
    NOT ({_blank('o.onlineOrderId')} OR {_blank('o.customerId')} OR {_blank('o.orderDatetime')}
      OR {_blank('o.shippingProvince')} OR {_blank('o.orderStatus')} OR {_blank('o.paymentMethod')}) AS present
  FROM ord),
ord_valid AS (SELECT * FROM ord_typed WHERE present AND oid > 0 AND ots IS NOT NULL AND ots <= fetchedAt),
ord_first AS (
  SELECT oid, customerId FROM (
    SELECT oid, customerId, row_number() OVER (PARTITION BY oid ORDER BY fetchedAt, pollId, page, orderPos) AS rk
    FROM ord_valid) WHERE rk = 1),
ord_last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY oid ORDER BY fetchedAt DESC, pollId DESC, page DESC, orderPos DESC) AS rk
    FROM ord_valid) WHERE rk = 1),
online_orders AS (
  SELECT l.oid AS onlineOrderId, f.customerId, l.ots AS orderDatetime, l.shippingProvince, l.orderStatus,
    l.paymentMethod, l.fetchedAt AS lastFetchedAt
  FROM ord_last l JOIN ord_first f ON f.oid = l.oid),
ol AS (
  SELECT fetchedAt, pollId, page, orderPos, generate_subscripts(lines, 1) AS linePos, unnest(lines) AS l
  FROM ord_valid),
ol_typed AS (
  SELECT fetchedAt, pollId, page, orderPos, linePos, l.productSKU AS productSKU,
    {_whole('l.lineId')} AS lineId, {_whole('l.onlineOrderId')} AS onlineOrderId,
    {_whole('l.quantity', 'INTEGER')} AS quantity, {_dec('l.unitPrice')} AS price,
    {_dec('l.discountApplied')} AS disc, {_dec('l.totalAmount')} AS tot,
    NOT ({_blank('l.lineId')} OR {_blank('l.onlineOrderId')} OR {_blank('l.productSKU')} OR {_blank('l.quantity')}
      OR {_blank('l.unitPrice')} OR {_blank('l.discountApplied')} OR {_blank('l.totalAmount')}) AS present
  FROM ol),
online_lines AS (
  SELECT lineId, onlineOrderId, productSKU, quantity, price::DECIMAL(10,2) AS unitPrice,
    disc::DECIMAL(10,2) AS discountApplied, tot::DECIMAL(10,2) AS totalAmount
  FROM (SELECT *, row_number() OVER (PARTITION BY lineId ORDER BY fetchedAt, pollId, page, orderPos, linePos) AS rk
        FROM ol_typed
        WHERE present AND lineId > 0 AND quantity > 0 AND onlineOrderId IS NOT NULL AND price > 0 AND disc >= 0
          AND tot > 0)
  WHERE rk = 1)"""

SALES_CTES = POS_CTES + "," + ONLINE_CTES + f""",
cur_products AS (
  SELECT productSKU, productName, categoryId FROM (
    SELECT *, row_number() OVER (PARTITION BY productSKU ORDER BY changedAt DESC) AS rk FROM products) WHERE rk = 1),
catalog AS (
  SELECT * FROM cur_products
  UNION ALL
  SELECT DISTINCT productSKU, productSKU, 0 FROM online_lines WHERE productSKU NOT IN (SELECT productSKU FROM products)),
both_lines AS (
  SELECT 'POS' AS channel, p.lineId, p.posTransactionId::VARCHAR AS sourceTransactionId, p.transactionDatetime,
    p.storeId, s.province, NULL::VARCHAR AS customerId, NULL::VARCHAR AS orderStatus, NULL::VARCHAR AS paymentMethod,
    p.productSKU, p.quantity, p.unitPrice, p.discountApplied
  FROM pos_lines p JOIN stores s ON s.storeId = p.storeId
  UNION ALL
  SELECT 'ONLINE', l.lineId, l.onlineOrderId::VARCHAR, o.orderDatetime, NULL::INTEGER, o.shippingProvince,
    o.customerId, o.orderStatus, o.paymentMethod, l.productSKU, l.quantity, l.unitPrice, l.discountApplied
  FROM online_lines l JOIN online_orders o ON o.onlineOrderId = l.onlineOrderId),
sales_lines AS (
  SELECT b.channel, b.lineId, b.sourceTransactionId, b.transactionDatetime, b.transactionDatetime::DATE AS saleDate,
    b.storeId, b.province, b.customerId, b.orderStatus, b.paymentMethod, b.productSKU,
    {_title(_strip('c.productName'))} AS productName, k.name AS categoryName, b.quantity,
    b.unitPrice::DECIMAL(12,2) AS unitPrice, greatest(b.discountApplied, 0)::DECIMAL(12,2) AS discount,
    (b.quantity * b.unitPrice)::DECIMAL(14,2) AS grossAmount,
    (b.quantity * b.unitPrice - greatest(b.discountApplied, 0))::DECIMAL(14,2) AS netAmount
  FROM both_lines b JOIN catalog c ON c.productSKU = b.productSKU JOIN categories k ON k.categoryId = c.categoryId),
fact AS (
  SELECT *, CASE WHEN channel = 'POS' THEN 'POS' ELSE 'Online' END AS channelName,
    CASE WHEN channel = 'POS' THEN 'In-Store' ELSE 'E-Commerce' END AS channelType,
    (netAmount * 100)::HUGEINT AS cents
  FROM sales_lines WHERE province IS NOT NULL AND quantity > 0)"""

POS_CSV_INGEST = f"WITH {POS_CTES}\nSELECT * FROM pos_lines"

POS_JOB_COUNTERS = f"""WITH {POS_CTES},
status AS (
  SELECT t.fileName,
    CASE WHEN v.lineNo IS NULL THEN 'error'
         WHEN k.lineNo IS NULL OR a.lineNo IS NULL THEN 'rejected' ELSE 'valid' END AS s
  FROM pos_typed t
  LEFT JOIN pos_valid v ON v.fileName = t.fileName AND v.lineNo = t.lineNo
  LEFT JOIN pos_kept_txn k ON k.fileName = t.fileName AND k.lineNo = t.lineNo
  LEFT JOIN pos_acc a ON a.fileName = t.fileName AND a.lineNo = t.lineNo)
SELECT fileName, 'completed' AS status, count(*) AS totalRows, count(*) FILTER (WHERE s = 'valid') AS validRows,
  count(*) FILTER (WHERE s = 'rejected') AS rejectedRows, count(*) FILTER (WHERE s = 'error') AS errorRows
FROM status GROUP BY fileName"""

ORDER_FEED_FLATTEN = """
WITH ord AS (
  SELECT pollId, page, fetchedAt, generate_subscripts(data, 1) AS orderPos, unnest(data) AS o FROM order_pages),
lines AS (
  SELECT pollId, page, fetchedAt, orderPos, o, CASE WHEN len(o.lines) > 0 THEN o.lines ELSE [NULL] END AS ls FROM ord),
x AS (
  SELECT pollId, page, fetchedAt, orderPos, o, generate_subscripts(ls, 1) AS lp, unnest(ls) AS l FROM lines)
SELECT pollId, page, orderPos, CASE WHEN l IS NULL THEN NULL ELSE lp END::INTEGER AS linePos, fetchedAt,
  o.onlineOrderId, o.customerId, o.orderDatetime, o.shippingProvince, o.orderStatus, o.paymentMethod,
  l.lineId, l.onlineOrderId AS lineOrderId, l.productSKU, l.quantity, l.unitPrice, l.discountApplied, l.totalAmount
FROM x"""

ONLINE_ORDER_INGEST = f"WITH {ONLINE_CTES}\nSELECT * FROM online_orders"
ONLINE_ORDER_LINES = f"WITH {ONLINE_CTES}\nSELECT * FROM online_lines"

INFERRED_CUSTOMERS = f"""WITH {ONLINE_CTES}
SELECT customerId, min(fetchedAt) AS firstSeenAt FROM ord_valid
WHERE customerId NOT IN (SELECT customerId FROM shoppers) GROUP BY customerId"""

INFERRED_PRODUCTS = f"""WITH {ONLINE_CTES}
SELECT DISTINCT productSKU, productSKU AS productName, 0 AS categoryId, 'Uncategorised' AS categoryName
FROM online_lines WHERE productSKU NOT IN (SELECT productSKU FROM products)"""

_FEEDBACK_CTES = f"""{ONLINE_CTES},
known AS (
  SELECT customerId FROM shoppers
  UNION SELECT customerId FROM ord_valid WHERE customerId NOT IN (SELECT customerId FROM shoppers)),
judged AS (
  SELECT r.*, CASE WHEN {_iso('r.submissionDate')} IS NOT NULL
    THEN TRY_CAST(substr({_strip('r.submissionDate')}, 1, 10) AS DATE) END AS d FROM survey_responses r),
refused AS (
  SELECT *, CASE WHEN d IS NULL THEN 'date' WHEN d > DATE '2025-01-01' THEN 'future'
    WHEN customerId IS NULL OR customerId NOT IN (SELECT customerId FROM known) THEN 'customer' END AS why
  FROM judged),
surveys AS (
  SELECT responseId, customerId,
    CASE WHEN onlineOrderId IN (SELECT onlineOrderId FROM online_orders) THEN onlineOrderId END AS onlineOrderId,
    d AS submissionDate, satisfactionScore, npsScore, productRating, deliveryRating, freeTextComments
  FROM (SELECT *, row_number() OVER (PARTITION BY responseId ORDER BY fetchedAt) AS rk FROM refused WHERE why IS NULL)
  WHERE rk = 1)"""

FEEDBACK_INGEST = f"WITH {_FEEDBACK_CTES}\nSELECT * FROM surveys"

FEEDBACK_INGEST_SUMMARY = f"""WITH {_FEEDBACK_CTES}
SELECT count(*) AS total, (SELECT count(*) FROM surveys) AS created,
  count(*) - count(*) FILTER (WHERE why IS NOT NULL) - (SELECT count(*) FROM surveys) AS skipped,
  count(*) FILTER (WHERE why IS NOT NULL) AS errors
FROM refused"""

SALES_LINES = f"WITH {SALES_CTES}\nSELECT * EXCLUDE (transactionDatetime), transactionDatetime FROM sales_lines"

DAILY_REVENUE = f"""WITH {SALES_CTES}
SELECT saleDate, sum(netAmount)::DOUBLE AS dailyRevenue, count(*) AS transactions FROM fact GROUP BY saleDate"""

KPI_SUMMARY = f"""WITH {SALES_CTES}
SELECT sum(netAmount)::DOUBLE AS totalRevenue, count(*) AS totalTransactions,
  count(DISTINCT customerId) AS uniqueCustomers, sum(quantity)::BIGINT AS totalUnitsSold,
  {_round_mean('sum(cents)', 'count(cents)', 0)} / 100 AS avgOrderValue
FROM fact"""

REGIONAL_COMPARISON = f"""WITH {SALES_CTES}
SELECT province AS regionName, count(*) AS transactions, sum(quantity)::BIGINT AS unitsSold,
  sum(netAmount)::DOUBLE AS revenue, {_round_mean('sum(cents)', 'count(cents)', 0)} / 100 AS avgOrderValue,
  count(DISTINCT customerId) AS uniqueCustomers
FROM fact GROUP BY province"""

CATEGORY_REVENUE = f"""WITH {SALES_CTES}
SELECT categoryName, sum(netAmount)::DOUBLE AS totalRevenue, sum(quantity)::BIGINT AS totalUnitsSold
FROM fact GROUP BY categoryName"""

WEEKLY_SUMMARY = f"""WITH {SALES_CTES}
SELECT year(saleDate)::INTEGER AS year, weekofyear(saleDate)::INTEGER AS week, min(saleDate) AS weekStart,
  max(saleDate) AS weekEnd, sum(netAmount)::DOUBLE AS weeklyRevenue, count(*) AS transactions,
  count(DISTINCT customerId) AS uniqueCustomers, sum(quantity)::BIGINT AS unitsSold,
  {_round_mean('sum(cents)', 'count(cents)', 0)} / 100 AS avgOrderValue
FROM fact GROUP BY 1, 2"""

MONTHLY_REVENUE_TREND = f"""WITH {SALES_CTES}
SELECT date_trunc('month', saleDate)::DATE AS monthStart, strftime(date_trunc('month', saleDate), '%b %Y') AS monthLabel,
  sum(netAmount)::DOUBLE AS monthlyRevenue, count(*) AS transactions
FROM fact WHERE date_trunc('month', saleDate) < DATE '2025-01-01' GROUP BY 1, 2"""

PRODUCT_REVENUE_RANK = f"""WITH {SALES_CTES},
g AS (
  SELECT productName, categoryName, sum(netAmount) AS rev, sum(quantity)::BIGINT AS totalUnitsSold,
    count(*) AS totalTransactions,
    {_round_mean('sum((unitPrice * 100)::HUGEINT)', 'count(unitPrice)', 0)} / 100 AS avgUnitPrice
  FROM fact GROUP BY 1, 2)
SELECT productName, categoryName, rev::DOUBLE AS totalRevenue, totalUnitsSold, totalTransactions, avgUnitPrice,
  rank() OVER (ORDER BY rev DESC)::INTEGER AS revenueRank
FROM g"""

TOP5_PRODUCTS_ALL_TIME = f"""WITH {SALES_CTES},
g AS (
  SELECT productSKU, any_value(productName) AS productName, any_value(categoryName) AS categoryName,
    sum(netAmount) AS rev, sum(quantity)::BIGINT AS unitsSold FROM fact GROUP BY productSKU),
r AS (SELECT *, rank() OVER (ORDER BY rev DESC, unitsSold DESC)::INTEGER AS revenueRank FROM g)
SELECT productSKU, productName, categoryName, rev::DOUBLE AS totalRevenue, unitsSold, revenueRank
FROM r ORDER BY revenueRank, productSKU LIMIT 5"""

CUSTOMER_SEGMENTS = f"""WITH {SALES_CTES},
c AS (
  SELECT customerId, count(*) AS tx, sum(netAmount) AS rev, sum(cents) AS sc, sum(quantity) AS units
  FROM fact WHERE customerId IS NOT NULL GROUP BY customerId),
s AS (
  SELECT *, CASE WHEN tx >= 10 THEN 'High Value' WHEN tx >= 5 THEN 'Mid Value' ELSE 'Low Value' END AS segment FROM c)
SELECT segment, count(*) AS totalCustomers, sum(tx)::BIGINT AS transactions, sum(rev)::DOUBLE AS revenue,
  round(avg(sc::DECIMAL(38,10) / tx) / 100, 2)::DOUBLE AS avgOrderValue, sum(units)::BIGINT AS unitsSold
FROM s GROUP BY segment"""

DIM_CUSTOMER_SCD2 = """
WITH s AS (SELECT DISTINCT customerId, changedAt, fullName, email, isActive FROM shoppers),
p AS (
  SELECT *, lag(fullName) OVER w AS pf, lag(email) OVER w AS pe, lag(isActive) OVER w AS pa,
    row_number() OVER w AS n
  FROM s WINDOW w AS (PARTITION BY customerId ORDER BY changedAt)),
starts AS (
  SELECT customerId, changedAt::DATE AS validFrom, changedAt, fullName, email, isActive FROM p
  WHERE n = 1 OR fullName IS DISTINCT FROM pf OR email IS DISTINCT FROM pe OR isActive IS DISTINCT FROM pa),
per_day AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customerId, validFrom ORDER BY changedAt DESC) AS rk
                 FROM starts) WHERE rk = 1)
SELECT customerId, validFrom, lead(validFrom) OVER (PARTITION BY customerId ORDER BY validFrom) AS validTo,
  fullName, email, isActive,
  lead(validFrom) OVER (PARTITION BY customerId ORDER BY validFrom) IS NULL AS isCurrent
FROM per_day"""

JOB_STATS_TODAY = """
SELECT count(*) FILTER (WHERE createdAt::DATE = DATE '2025-01-01') AS jobsToday,
  count(*) FILTER (WHERE createdAt::DATE = DATE '2025-01-01' AND status = 'completed') AS succeededToday,
  count(*) FILTER (WHERE createdAt::DATE = DATE '2025-01-01' AND status = 'failed') AS failedToday,
  coalesce(sum(validRows) FILTER (WHERE status = 'completed'), 0)::BIGINT AS recordsIngested
FROM ingest_jobs WHERE source IN ('pos', 'online')"""

STALE_JOB_RECONCILIATION = """
SELECT jobId, source, status,
  CASE WHEN status = 'running' AND updatedAt < TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 10 MINUTE
       THEN 'failed' ELSE status END AS newStatus,
  (status = 'running' AND updatedAt < TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 10 MINUTE) AS changed
FROM ingest_jobs"""

SOURCE_HEALTH = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source ORDER BY createdAt DESC, jobId DESC) AS rk
                 FROM ingest_jobs) WHERE rk = 1),
src AS (SELECT * FROM (VALUES ('pos'), ('online'), ('inventory'), ('feedback')) t(source)),
j AS (
  SELECT s.source, l.status, l.updatedAt,
    floor(epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00' - l.updatedAt) / 60000000)::BIGINT AS m
  FROM src s LEFT JOIN latest l ON l.source = s.source)
SELECT source, CASE WHEN status = 'completed' THEN 'healthy' WHEN status = 'failed' THEN 'down' ELSE 'degraded' END AS health,
  updatedAt::TIMESTAMP AS lastSyncAt,
  CASE WHEN updatedAt IS NULL THEN 'Never' WHEN m < 1 THEN 'Just now' WHEN m < 60 THEN m || 'm ago'
       WHEN m < 1440 THEN (m // 60) || 'h ago' ELSE (m // 1440) || 'd ago' END AS lastSyncLabel
FROM j"""

LINEAGE_REPORT_BY_SOURCE = r"""
WITH e AS (
  SELECT CASE WHEN dataSource IS NULL OR regexp_replace(dataSource, '^\s+|\s+$', '', 'g') = '' THEN 'unknown'
              ELSE regexp_replace(dataSource, '^\s+|\s+$', '', 'g') END AS sourceName,
    runId, step, CASE WHEN stage IS NULL OR regexp_replace(stage, '^\s+|\s+$', '', 'g') = '' THEN 'unspecified'
                      ELSE stage END AS stageName,
    coalesce(list_position(['extract', 'quality', 'cleanse', 'transform', 'load', 'publish'], stage), 7) AS rk,
    recordedAt, sourceTable, targetTable, rowsIn, rowsOut, round(qualityScore, 4) AS qualityScore
  FROM lineage_log)
SELECT sourceName, row_number() OVER (PARTITION BY sourceName ORDER BY rk, recordedAt, runId, step)::INTEGER AS stepOrder,
  runId, step, stageName, sourceTable, targetTable, rowsIn, rowsOut, qualityScore
FROM e"""

_FEEDBACK_EXTRACT_CTES = f"""{_FEEDBACK_CTES},
cur_shoppers AS (
  SELECT customerId, fullName, email FROM (
    SELECT *, row_number() OVER (PARTITION BY customerId ORDER BY changedAt DESC) AS rk FROM shoppers) WHERE rk = 1),
fb_extract AS (
  SELECT s.responseId, s.customerId, c.fullName, c.email, s.onlineOrderId, o.shippingProvince AS province,
    s.submissionDate, s.satisfactionScore, s.npsScore, s.productRating, s.deliveryRating,
    coalesce({_strip('s.freeTextComments')} <> '', false) AS hasFreeText
  FROM surveys s JOIN online_orders o ON o.onlineOrderId = s.onlineOrderId
  LEFT JOIN cur_shoppers c ON c.customerId = s.customerId),
fb_fact AS (
  SELECT * FROM fb_extract
  WHERE (satisfactionScore IS NULL OR satisfactionScore BETWEEN 1 AND 10)
    AND (npsScore IS NULL OR npsScore BETWEEN 0 AND 10)
    AND (productRating IS NULL OR productRating BETWEEN 1 AND 5)
    AND (deliveryRating IS NULL OR deliveryRating BETWEEN 1 AND 5))"""

FEEDBACK_EXTRACT = f"WITH {_FEEDBACK_EXTRACT_CTES}\nSELECT * FROM fb_extract"

FACT_FEEDBACK = f"""WITH {_FEEDBACK_EXTRACT_CTES}
SELECT responseId, submissionDate, customerId, province, NULL::VARCHAR AS productSKU, satisfactionScore, npsScore,
  productRating, deliveryRating, hasFreeText FROM fb_fact"""

REGIONAL_SATISFACTION_NPS = f"""WITH {_FEEDBACK_EXTRACT_CTES},
g AS (
  SELECT province, count(*) AS n, sum(productRating) AS sp, count(productRating) AS np, sum(deliveryRating) AS sd,
    count(deliveryRating) AS nd, count(*) FILTER (WHERE npsScore >= 9) AS promoters,
    count(*) FILTER (WHERE npsScore <= 6) AS detractors, count(*) FILTER (WHERE npsScore BETWEEN 7 AND 8) AS passives
  FROM fb_fact WHERE province IS NOT NULL GROUP BY province)
SELECT province AS regionName, n AS feedbackCount,
  {_round_mean('(sp * nd + sd * np)', '(2 * np * nd)', 2)} AS avgSatisfaction,
  {_round_mean('sp', 'np', 2)} AS avgProductRating, {_round_mean('sd', 'nd', 2)} AS avgDeliveryRating,
  {_round_mean('(promoters - detractors) * 100', 'n', 1)} AS npsScore, promoters, detractors, passives,
  coalesce((sp * nd + sd * np) < 3.5 * (2 * np * nd), false) AS belowThreshold
FROM g"""

_INVENTORY_CTES = """
latest_stock AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY inventoryId ORDER BY recordedAt DESC, currentStockQty DESC,
      reorderThreshold DESC, productSKU DESC) AS rk
    FROM stock_levels WHERE recordedAt <= TIMESTAMPTZ '2025-01-01 00:00:00+00') WHERE rk = 1),
inv_products AS (
  SELECT productSKU, productName, categoryId FROM (
    SELECT *, row_number() OVER (PARTITION BY productSKU ORDER BY changedAt DESC) AS rk FROM products) WHERE rk = 1),
ref_store AS (SELECT storeId, storeName, province FROM stores ORDER BY storeId LIMIT 1),
inv AS (
  SELECT l.inventoryId, l.productSKU, p.productName, k.name AS categoryName, r.storeId::INTEGER AS storeId,
    r.storeName, r.province, l.currentStockQty AS stockQuantity, l.reorderThreshold, l.lastRestockedDate,
    (DATE '2025-01-01' - l.lastRestockedDate)::INTEGER AS daysSinceRestock,
    l.currentStockQty < l.reorderThreshold AS isBelowReorder
  FROM latest_stock l JOIN inv_products p ON p.productSKU = l.productSKU
  JOIN categories k ON k.categoryId = p.categoryId CROSS JOIN ref_store r)"""

INVENTORY_EXTRACT = f"WITH {_INVENTORY_CTES}\nSELECT * FROM inv"

FACT_INVENTORY_SNAPSHOT = f"""WITH {_INVENTORY_CTES}
SELECT inventoryId, DATE '2025-01-01' AS snapshotDate, productSKU, storeId,
  coalesce(CASE WHEN {_strip('storeName')} <> '' THEN storeName END,
           CASE WHEN {_strip('province')} <> '' THEN province END, 'unknown') AS locationLabel,
  stockQuantity, reorderThreshold, daysSinceRestock, isBelowReorder
FROM inv"""

CATEGORY_TURNOVER = f"""WITH {SALES_CTES}, {_INVENTORY_CTES},
sold AS (SELECT categoryName AS category, sum(quantity)::BIGINT AS unitsSold FROM fact GROUP BY 1),
stock AS (SELECT categoryName AS category, sum(stockQuantity) AS s, count(stockQuantity) AS n FROM inv GROUP BY 1)
SELECT category, unitsSold, {_round_mean('s', 'n', 2)} AS avgInventory,
  {_round_mean('unitsSold * n', 's', 2)} AS turnoverRatio, 2.0::DOUBLE AS threshold,
  coalesce(s > 0 AND unitsSold * n < 2.0 * s, false) AS belowThreshold,
  CASE WHEN s > 0 AND unitsSold * n < 2.0 * s THEN '⚠ Below 2.0' ELSE 'OK' END AS label
FROM sold JOIN stock USING (category)"""

DAILY_REVENUE_BY_CHANNEL = f"""WITH {SALES_CTES}
SELECT saleDate, channelName, channelType, count(*) AS transactions,
  sum(quantity * unitPrice - discount)::DOUBLE AS dailyRevenue, sum(discount)::DOUBLE AS totalDiscount
FROM fact WHERE saleDate >= DATE '2024-12-02' AND (orderStatus IS NULL OR lower(orderStatus) = 'completed')
GROUP BY 1, 2, 3"""

CHANNEL_SPLIT_30D = f"""WITH {SALES_CTES}
SELECT channelType, sum(quantity * unitPrice - discount)::DOUBLE AS revenue, count(*) AS transactions
FROM fact WHERE saleDate >= DATE '2024-12-02' AND (orderStatus IS NULL OR lower(orderStatus) = 'completed')
GROUP BY 1"""

CUSTOMER_PERFORMANCE = f"""WITH {SALES_CTES},
cur AS (
  SELECT customerId, fullName FROM (
    SELECT *, row_number() OVER (PARTITION BY customerId ORDER BY changedAt DESC) AS rk FROM shoppers) WHERE rk = 1)
SELECT f.customerId, any_value(c.fullName) AS fullName, count(*) AS transactions, sum(quantity)::BIGINT AS unitsSold,
  sum(netAmount)::DOUBLE AS revenue, {_round_mean('sum(cents)', 'count(cents)', 0)} / 100 AS avgOrderValue
FROM fact f LEFT JOIN cur c ON c.customerId = f.customerId WHERE f.customerId IS NOT NULL GROUP BY f.customerId"""

TOP10_PRODUCTS = f"""WITH {SALES_CTES},
g AS (
  SELECT productName, categoryName, sum(netAmount) AS rev, sum(quantity)::BIGINT AS totalUnitsSold,
    count(*) AS totalTransactions,
    {_round_mean('sum((unitPrice * 100)::HUGEINT)', 'count(unitPrice)', 0)} / 100 AS avgUnitPrice
  FROM fact GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (ORDER BY rev DESC)::INTEGER AS revenueRank FROM g)
SELECT productName, categoryName, rev::DOUBLE AS totalRevenue, totalUnitsSold, totalTransactions, avgUnitPrice,
  revenueRank FROM r WHERE revenueRank <= 10"""

PRODUCT_SALES_VELOCITY = f"""WITH {SALES_CTES}
SELECT productName, categoryName, sum(quantity)::BIGINT AS totalUnitsSold, count(DISTINCT saleDate) AS activeSalesDays,
  {_round_mean('sum(quantity)', 'count(DISTINCT saleDate)', 2)} AS avgUnitsPerDay,
  sum(netAmount)::DOUBLE AS totalRevenue
FROM fact GROUP BY 1, 2"""

DIM_PRODUCT_SCD2 = f"""
WITH s AS (
  SELECT DISTINCT p.productSKU, p.changedAt, {_title(_strip('p.productName'))} AS productName, k.name AS categoryName
  FROM products p LEFT JOIN categories k ON k.categoryId = p.categoryId),
p AS (
  SELECT *, lag(productName) OVER w AS pn, lag(categoryName) OVER w AS pc, row_number() OVER w AS n
  FROM s WINDOW w AS (PARTITION BY productSKU ORDER BY changedAt)),
starts AS (
  SELECT productSKU, changedAt::DATE AS validFrom, changedAt, productName, categoryName FROM p
  WHERE n = 1 OR productName IS DISTINCT FROM pn OR categoryName IS DISTINCT FROM pc),
per_day AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY productSKU, validFrom ORDER BY changedAt DESC) AS rk
                 FROM starts) WHERE rk = 1)
SELECT productSKU, validFrom, lead(validFrom) OVER (PARTITION BY productSKU ORDER BY validFrom) AS validTo,
  productName, categoryName,
  lead(validFrom) OVER (PARTITION BY productSKU ORDER BY validFrom) IS NULL AS isCurrent
FROM per_day"""

CHECK_CONSTRAINT_REJECTS = f"""WITH {SALES_CTES}, {_FEEDBACK_EXTRACT_CTES.replace(ONLINE_CTES + ",", "", 1)}
SELECT 'factSales' AS factTable, channel || ':' || lineId AS rowId, 'quantity_positive' AS "constraint"
FROM sales_lines WHERE province IS NOT NULL AND NOT coalesce(quantity > 0, false)
UNION ALL
SELECT 'factFeedback', responseId::VARCHAR, c FROM fb_extract, LATERAL (
  SELECT unnest([CASE WHEN satisfactionScore NOT BETWEEN 1 AND 10 THEN 'satisfaction_range' END,
                 CASE WHEN npsScore NOT BETWEEN 0 AND 10 THEN 'nps_range' END,
                 CASE WHEN productRating NOT BETWEEN 1 AND 5 THEN 'product_rating_range' END,
                 CASE WHEN deliveryRating NOT BETWEEN 1 AND 5 THEN 'delivery_rating_range' END]) AS c) t
WHERE c IS NOT NULL"""


# Query name -> reference SQL, for the jobs that have one.
BY_QUERY = {
    "pos_csv_ingest": POS_CSV_INGEST,
    "pos_job_counters": POS_JOB_COUNTERS,
    "order_feed_flatten": ORDER_FEED_FLATTEN,
    "online_order_ingest": ONLINE_ORDER_INGEST,
    "online_order_lines": ONLINE_ORDER_LINES,
    "inferred_customers": INFERRED_CUSTOMERS,
    "inferred_products": INFERRED_PRODUCTS,
    "feedback_ingest": FEEDBACK_INGEST,
    "feedback_ingest_summary": FEEDBACK_INGEST_SUMMARY,
    "sales_lines": SALES_LINES,
    "daily_revenue": DAILY_REVENUE,
    "kpi_summary": KPI_SUMMARY,
    "regional_comparison": REGIONAL_COMPARISON,
    "category_revenue": CATEGORY_REVENUE,
    "weekly_summary": WEEKLY_SUMMARY,
    "monthly_revenue_trend": MONTHLY_REVENUE_TREND,
    "product_revenue_rank": PRODUCT_REVENUE_RANK,
    "top5_products_all_time": TOP5_PRODUCTS_ALL_TIME,
    "customer_segments": CUSTOMER_SEGMENTS,
    "dim_customer_scd2": DIM_CUSTOMER_SCD2,
    "job_stats_today": JOB_STATS_TODAY,
    "stale_job_reconciliation": STALE_JOB_RECONCILIATION,
    "source_health": SOURCE_HEALTH,
    "lineage_report_by_source": LINEAGE_REPORT_BY_SOURCE,
    "feedback_extract": FEEDBACK_EXTRACT,
    "fact_feedback": FACT_FEEDBACK,
    "regional_satisfaction_nps": REGIONAL_SATISFACTION_NPS,
    "inventory_extract": INVENTORY_EXTRACT,
    "fact_inventory_snapshot": FACT_INVENTORY_SNAPSHOT,
    "category_turnover": CATEGORY_TURNOVER,
    "daily_revenue_by_channel": DAILY_REVENUE_BY_CHANNEL,
    "channel_split_30d": CHANNEL_SPLIT_30D,
    "customer_performance": CUSTOMER_PERFORMANCE,
    "top10_products": TOP10_PRODUCTS,
    "product_sales_velocity": PRODUCT_SALES_VELOCITY,
    "dim_product_scd2": DIM_PRODUCT_SCD2,
    "check_constraint_rejects": CHECK_CONSTRAINT_REJECTS,
}
