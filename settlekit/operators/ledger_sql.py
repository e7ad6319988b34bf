"""Reference SQL (DuckDB) for the ledger, summary and quality jobs."""

from settlekit.operators.sql_common import CONTROLS, LINES, file_base, profile_base

SETTLEMENT_CONTROL_ROWS = f"""
WITH {CONTROLS},
c AS (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS k FROM controls
),
dl AS (
    SELECT source_file, count(DISTINCT line_no) AS n FROM settlement_lines
    WHERE transaction_type IS NOT NULL GROUP BY source_file
)
SELECT c.source_file, c.settlement_id,
       CASE folder WHEN 'us' THEN strptime(settlement_start_date, '%Y-%m-%d %H:%M:%S UTC')
                   WHEN 'ca' THEN strptime(settlement_start_date, '%d.%m.%Y %H:%M:%S UTC') END AS start_time,
       CASE folder WHEN 'us' THEN strptime(settlement_end_date, '%Y-%m-%d %H:%M:%S UTC')
                   WHEN 'ca' THEN strptime(settlement_end_date, '%d.%m.%Y %H:%M:%S UTC') END AS end_time,
       CASE folder WHEN 'us' THEN strptime(deposit_date, '%Y-%m-%d %H:%M:%S UTC')
                   WHEN 'ca' THEN strptime(deposit_date, '%d.%m.%Y %H:%M:%S UTC') END AS deposit_time,
       TRY_CAST(total_amount AS DECIMAL(18,2)) AS total_amount, currency, coalesce(dl.n, 0) AS detail_lines
FROM c LEFT JOIN dl USING (source_file) WHERE k = 1
"""

RECONCILE_SETTLEMENTS = f"""
WITH {LINES}, {CONTROLS},
lt AS (
    SELECT settlement_id, CAST(coalesce(sum(amt), 0) AS DECIMAL(18,2)) AS line_total,
           count(*) - count(amt) AS skipped_lines
    FROM lines GROUP BY settlement_id
),
ct AS (SELECT settlement_id, CAST(sum(TRY_CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS control_total
       FROM controls GROUP BY settlement_id)
SELECT coalesce(lt.settlement_id, ct.settlement_id) AS settlement_id,
       coalesce(line_total, CAST(0 AS DECIMAL(18,2))) AS line_total, control_total,
       CAST(coalesce(line_total, 0) - control_total AS DECIMAL(18,2)) AS difference,
       CASE WHEN control_total IS NULL THEN NULL ELSE coalesce(line_total, 0) = control_total END AS is_balanced,
       coalesce(skipped_lines, 0) AS skipped_lines
FROM lt FULL JOIN ct ON lt.settlement_id = ct.settlement_id
"""

POSTED_DATE_BOUNDS = f"""
WITH {LINES}
SELECT upper(folder) AS account, min(fdate) AS first_date, max(fdate) AS last_date,
       count(fdate) AS valid_lines, count(*) - count(fdate) AS invalid_lines
FROM lines WHERE folder IN ('us', 'ca') GROUP BY folder HAVING count(fdate) > 0
"""

QUARANTINE_BAD_LINES = f"""
WITH {LINES}
SELECT source_file, line_no, settlement_id,
       CASE WHEN amt IS NULL THEN 'bad_amount'
            WHEN quantity_purchased IS NOT NULL AND qty IS NULL THEN 'bad_quantity'
            ELSE 'bad_date' END AS reason,
       amount AS raw_amount, posted_date AS raw_posted_date
FROM lines WHERE amt IS NULL OR (quantity_purchased IS NOT NULL AND qty IS NULL) OR fdate IS NULL
"""

DEPOSIT_TOTALS = f"""
WITH {CONTROLS}
SELECT CASE folder WHEN 'us' THEN CAST(try_strptime(split_part(deposit_date, ' ', 1), '%Y-%m-%d') AS DATE)
                   WHEN 'ca' THEN CAST(try_strptime(split_part(deposit_date, ' ', 1), '%d.%m.%Y') AS DATE) END AS deposit_date,
       currency, count(DISTINCT settlement_id) AS settlements,
       CAST(sum(TRY_CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total
FROM controls GROUP BY ALL
"""

def monthly_summary_sql(profile: str) -> str:
    return f"""
WITH {LINES}, {profile_base(profile)},
b AS (SELECT month, amount_type, transaction_type, amt FROM base WHERE amount_type IS NOT NULL)
SELECT month, amount_type, transaction_type, CAST(sum(amt) AS DECIMAL(18,2)) AS amount FROM b GROUP BY ALL
UNION ALL
SELECT month, 'Grand Total', transaction_type, CAST(sum(amt) AS DECIMAL(18,2)) FROM b GROUP BY ALL
UNION ALL
SELECT month, amount_type, 'Grand Total', CAST(sum(amt) AS DECIMAL(18,2)) FROM b GROUP BY ALL
UNION ALL
SELECT month, 'Grand Total', 'Grand Total', CAST(sum(amt) AS DECIMAL(18,2)) FROM b GROUP BY ALL
"""


MONTHLY_SUMMARY = monthly_summary_sql("US")
MONTHLY_SUMMARY_CA = monthly_summary_sql("CA")

SETTLEMENT_SUMMARY = f"""
WITH {LINES}
SELECT settlement_id, transaction_type, amount_type, CAST(sum(amt) AS DECIMAL(18,2)) AS amount, count(*) AS lines
FROM lines WHERE amt IS NOT NULL GROUP BY ALL
"""

MARKETPLACE_MONTH_TOTALS = f"""
WITH {LINES}, {profile_base('US')}
SELECT month, marketplace_name, CAST(sum(amt) AS DECIMAL(18,2)) AS amount,
       count(DISTINCT CASE WHEN transaction_type = 'Order' THEN order_id END) AS orders, count(*) AS lines
FROM base GROUP BY ALL
"""


def _by_desc(amount_type: str, measure: str) -> str:
    return f"""
WITH {LINES}, {profile_base('US')}
SELECT month, marketplace_name, amount_description, transaction_type,
       CAST(sum(amt) AS DECIMAL(18,2)) AS {measure}, count(*) AS lines
FROM base WHERE amount_type = '{amount_type}' GROUP BY ALL
"""


FEE_BREAKDOWN_BY_MONTH = _by_desc("ItemFees", "fees")
WITHHELD_TAX_BY_MONTH = _by_desc("ItemWithheldTax", "withheld")

OTHER_TRANSACTIONS_BY_MONTH = f"""
WITH {LINES}, {profile_base('US')}
SELECT month, transaction_type, amount_type, amount_description, CAST(sum(amt) AS DECIMAL(18,2)) AS amount,
       count(*) AS lines
FROM base WHERE transaction_type NOT IN ('Order', 'Refund') GROUP BY ALL
"""

COMPONENT_TOTALS_BY_MONTH = f"""
WITH {LINES}, {profile_base('US')}
SELECT month, marketplace_name, transaction_type, amount_description || ':' || amount_type AS component,
       CAST(sum(amt) AS DECIMAL(18,2)) AS amount, count(*) AS lines
FROM base WHERE transaction_type IN ('Order', 'Refund') AND amount_description IS NOT NULL
  AND amount_type IS NOT NULL
GROUP BY ALL
"""

REPEATED_LINE_REPORT = """
SELECT source_file, line_no, count(*) AS copies, count(DISTINCT s) = 1 AS identical
FROM (SELECT source_file, line_no, CAST(to_json(t) AS VARCHAR) AS s FROM settlement_lines t) x
GROUP BY source_file, line_no HAVING count(*) > 1
"""

LATE_POSTED_LINES = f"""
WITH {LINES}, {CONTROLS}, {file_base()},
st AS (
    SELECT settlement_id,
           min(CASE folder WHEN 'us' THEN CAST(try_strptime(split_part(settlement_start_date, ' ', 1), '%Y-%m-%d') AS DATE)
                           WHEN 'ca' THEN CAST(try_strptime(split_part(settlement_start_date, ' ', 1), '%d.%m.%Y') AS DATE) END) AS s
    FROM controls GROUP BY settlement_id
)
SELECT f.settlement_id, f.month, count(*) AS late_lines, CAST(sum(amt) AS DECIMAL(18,2)) AS late_amount,
       CAST(max(st.s - f.fdate) AS INTEGER) AS max_days_early
FROM fbase f JOIN st ON st.settlement_id = f.settlement_id
WHERE f.fdate < st.s GROUP BY f.settlement_id, f.month
"""

FILE_ARRIVAL_LAG = f"""
WITH {CONTROLS},
fa AS (SELECT source_file, min(received_at) AS first_received, count(*) AS deliveries,
              min(settlement_id) AS settlement_id FROM file_arrivals GROUP BY source_file),
dep AS (
    SELECT source_file,
           min(CASE folder WHEN 'us' THEN strptime(deposit_date, '%Y-%m-%d %H:%M:%S UTC')
                           WHEN 'ca' THEN strptime(deposit_date, '%d.%m.%Y %H:%M:%S UTC') END) AS deposit_time
    FROM controls GROUP BY source_file
)
SELECT fa.source_file, fa.settlement_id, fa.first_received, fa.deliveries, dep.deposit_time,
       (epoch_us(fa.first_received) - epoch_us(CAST(dep.deposit_time AS TIMESTAMPTZ))) / 3600000000.0 AS lag_hours,
       (epoch_us(fa.first_received) - epoch_us(CAST(dep.deposit_time AS TIMESTAMPTZ))) / 3600000000.0 > 72 AS is_late
FROM fa LEFT JOIN dep USING (source_file)
"""

LEDGER_QUALITY_REPORT = f"""
WITH {LINES},
pf AS (
    SELECT source_file, count(*) AS rows, count(DISTINCT line_no) AS distinct_lines,
           bool_or(transaction_type IS NULL AND total_amount IS NOT NULL) AS has_control
    FROM settlement_lines GROUP BY source_file
),
ck AS (
    SELECT source_file, count(*) FILTER (WHERE amt IS NULL) AS bad_amount,
           count(*) FILTER (WHERE fdate IS NULL) AS bad_date,
           count(*) FILTER (WHERE transaction_type = 'Order' AND sku IS NULL) AS null_sku_order_lines,
           count(*) FILTER (WHERE transaction_type IN ('Order', 'Refund') AND shipment_id IS NULL) AS null_shipment_lines
    FROM lines GROUP BY source_file
)
SELECT pf.source_file, rows, distinct_lines, rows - distinct_lines AS repeated_rows,
       coalesce(bad_amount, 0) AS bad_amount, coalesce(bad_date, 0) AS bad_date,
       coalesce(null_sku_order_lines, 0) AS null_sku_order_lines,
       coalesce(null_shipment_lines, 0) AS null_shipment_lines, has_control
FROM pf LEFT JOIN ck USING (source_file)
"""

LATE_LINE_RESTATEMENT = f"""
WITH {LINES}, {file_base()},
fa AS (SELECT source_file, min(received_at) AS arrived FROM file_arrivals GROUP BY source_file),
x AS (
    SELECT f.month, f.amt,
           fa.arrived >= make_timestamptz(year(d), month(d), 6, 0, 0, 0, 'UTC') AS late
    FROM (SELECT *, CAST(strptime(month || '01', '%Y%m%d') AS DATE) + INTERVAL 1 MONTH AS d FROM fbase) f
    JOIN fa ON fa.source_file = f.source_file
)
SELECT month, count(*) AS lines, CAST(sum(amt) AS DECIMAL(18,2)) AS amount,
       count(*) FILTER (WHERE late) AS late_lines,
       CAST(coalesce(sum(amt) FILTER (WHERE late), 0) AS DECIMAL(18,2)) AS late_amount
FROM x GROUP BY month
"""

CROSS_MARKETPLACE_LINES = f"""
WITH {LINES}, {file_base()}
SELECT upper(folder) AS account, month, marketplace_name, count(*) AS lines,
       CAST(sum(amt) AS DECIMAL(18,2)) AS amount, count(DISTINCT order_id) AS orders
FROM fbase
WHERE folder IN ('us', 'ca')
  AND marketplace_name IS DISTINCT FROM (CASE folder WHEN 'us' THEN 'Amazon.com' ELSE 'Amazon.ca' END)
GROUP BY ALL
"""

REFUNDS_WITHOUT_ORDER = f"""
WITH {LINES}
SELECT order_id, count(*) AS refund_lines, CAST(coalesce(sum(amt), 0) AS DECIMAL(18,2)) AS refund_amount,
       min(source_file) AS first_file
FROM lines r
WHERE transaction_type = 'Refund' AND order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM lines o WHERE o.transaction_type = 'Order' AND o.order_id = r.order_id)
GROUP BY order_id
"""

ORDER_LIFECYCLE = f"""
WITH {LINES}
SELECT order_id, min(fdate) FILTER (WHERE transaction_type = 'Order') AS first_order_date,
       min(fdate) FILTER (WHERE transaction_type = 'Refund') AS first_refund_date,
       CAST(min(fdate) FILTER (WHERE transaction_type = 'Refund')
            - min(fdate) FILTER (WHERE transaction_type = 'Order') AS INTEGER) AS days_to_refund,
       CAST(coalesce(sum(amt), 0) AS DECIMAL(18,2)) AS net_amount, count(DISTINCT settlement_id) AS settlements
FROM lines WHERE order_id IS NOT NULL AND fdate IS NOT NULL
GROUP BY order_id HAVING count(*) FILTER (WHERE transaction_type IN ('Order', 'Refund')) > 0
"""

DAILY_PRINCIPAL_SERIES = f"""
WITH {LINES}, {file_base()},
d AS (
    SELECT fdate AS posted_date, marketplace_name, CAST(sum(amt) AS DECIMAL(18,2)) AS principal,
           CAST(sum(coalesce(qty, 0)) AS BIGINT) AS units, count(DISTINCT order_id) AS orders
    FROM fbase WHERE transaction_type = 'Order' AND amount_description = 'Principal' AND amount_type = 'ItemPrice'
    GROUP BY ALL
)
SELECT a.*, (SELECT CAST(sum(b.principal) AS DECIMAL(18,2)) FROM d b
             WHERE b.marketplace_name IS NOT DISTINCT FROM a.marketplace_name
               AND b.posted_date BETWEEN a.posted_date - 6 AND a.posted_date) AS principal_7d
FROM d a
"""

PROMOTION_SPEND_BY_ID = f"""
WITH {LINES}, {file_base()},
p AS (
    SELECT month, order_id, amt, line_no, source_file,
           list_distinct(list_filter(list_transform(string_split(promotion_id, ','),
                 lambda x: regexp_replace(x, '^[\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]+|[\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]+$', '', 'g')),
                 lambda x: x <> '')) AS ids
    FROM fbase WHERE amount_type = 'Promotion' AND promotion_id IS NOT NULL
)
SELECT month, promotion_id, count(*) AS lines, CAST(sum(amt) AS DECIMAL(18,2)) AS amount,
       count(DISTINCT order_id) AS orders
FROM (SELECT month, order_id, amt, unnest(ids) AS promotion_id FROM p) u
GROUP BY ALL
"""

RUNNING_SETTLEMENT_BALANCE = f"""
WITH {LINES}, {file_base()},
d AS (SELECT settlement_id, fdate AS posted_date, CAST(sum(amt) AS DECIMAL(18,2)) AS day_amount
      FROM fbase GROUP BY ALL)
SELECT settlement_id, posted_date, day_amount,
       CAST(sum(day_amount) OVER (PARTITION BY settlement_id ORDER BY posted_date) AS DECIMAL(18,2)) AS running_balance
FROM d
"""

UNIT_PRICE_OUTLIERS = f"""
WITH {LINES}, {file_base()},
u AS (
    SELECT source_file, line_no, sku, order_id, CAST(amt AS DOUBLE) / qty AS unit_price
    FROM fbase
    WHERE transaction_type = 'Order' AND amount_description = 'Principal' AND amount_type = 'ItemPrice'
      AND sku IS NOT NULL AND qty > 0
),
r AS (SELECT sku, unit_price, row_number() OVER (PARTITION BY sku ORDER BY unit_price) AS k,
             count(*) OVER (PARTITION BY sku) AS n FROM u),
m AS (SELECT sku, unit_price AS median_price FROM r WHERE k = CAST(ceil(n / 2.0) AS BIGINT))
SELECT u.source_file, u.line_no, u.sku, u.order_id, u.unit_price, m.median_price
FROM u JOIN m USING (sku)
WHERE m.median_price > 0 AND (u.unit_price > 3 * m.median_price OR u.unit_price < m.median_price / 3)
"""
