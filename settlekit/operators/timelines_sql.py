"""Reference SQL (DuckDB) for questions of order in time."""

from settlekit.operators.sql_common import LINES

REFUND_PRICE_REFERENCE = f"""
WITH {LINES},
typed AS (
    SELECT *, CASE folder WHEN 'us' THEN try_strptime(posted_date_time, '%Y-%m-%d %H:%M:%S UTC')
                          WHEN 'ca' THEN try_strptime(posted_date_time, '%d.%m.%Y %H:%M:%S UTC') END AS moment
    FROM lines WHERE amount_type = 'ItemPrice' AND amount_description = 'Principal' AND amt IS NOT NULL
),
refunds AS (SELECT * FROM typed WHERE transaction_type = 'Refund'),
sales AS (SELECT * FROM typed WHERE transaction_type = 'Order' AND qty > 0 AND moment IS NOT NULL),
ranked AS (
    SELECT r.source_file, r.line_no, r.order_id, r.sku, r.moment AS refund_time, r.amt AS refund_amount, s.source_file AS sale_file,
           s.line_no AS sale_line_no, s.moment AS sale_time, CAST(s.amt AS DOUBLE) / s.qty AS sale_price,
           row_number() OVER (PARTITION BY r.source_file, r.line_no
                              ORDER BY s.moment DESC NULLS LAST, s.source_file DESC, s.line_no DESC) AS place
    FROM refunds r LEFT JOIN sales s ON s.folder = r.folder AND s.sku = r.sku AND s.moment < r.moment
)
SELECT * EXCLUDE (place) FROM ranked WHERE place = 1
"""



def file_time(c: str) -> str:
    return (f"CASE account WHEN 'US' THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S UTC') "
            f"WHEN 'CA' THEN try_strptime({c}, '%d.%m.%Y %H:%M:%S UTC') END")


SETTLEMENT_PERIOD_OVERLAPS = rf"""
WITH rows AS (
    SELECT settlement_id, source_file, settlement_start_date AS s, settlement_end_date AS e, transaction_type, total_amount FROM settlement_lines
    UNION ALL SELECT settlement_id, source_file, settlement_start_date, settlement_end_date, transaction_type, total_amount FROM late_settlement_lines
),
periods AS (
    SELECT DISTINCT account, settlement_id, {file_time('s')} AS a, {file_time('e')} AS b
    FROM (SELECT *, upper(regexp_extract(source_file, '^(?:.*/)?(us|ca)/', 1)) AS account
          FROM rows WHERE transaction_type IS NULL AND total_amount IS NOT NULL)
    WHERE a < b
),
times AS (SELECT account, a AS t FROM periods UNION SELECT account, b FROM periods),
spans AS (SELECT account, t AS a, lead(t) OVER (PARTITION BY account ORDER BY t) AS b FROM times),
counted AS (
    SELECT *, (SELECT count(*) FROM periods p WHERE p.account = spans.account AND p.a <= spans.a AND p.b >= spans.b) AS n
    FROM spans WHERE b IS NOT NULL
),
marked AS (SELECT *, n IS DISTINCT FROM lag(n) OVER (PARTITION BY account ORDER BY a) AS begins FROM counted),
stretches AS (SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY account ORDER BY a) AS stretch FROM marked)
SELECT account, min(a) AS from_time, max(b) AS to_time, CASE WHEN n = 0 THEN 'gap' ELSE 'overlap' END AS kind, n AS settlements
FROM stretches WHERE n <> 1 GROUP BY account, stretch, n
"""

# Exact counts, which the sketches equal as long as there are few orders.
ORDER_OVERLAP_BY_MONTH = f"""
WITH {LINES},
orders AS (SELECT DISTINCT strftime(fdate, '%Y%m') AS month, order_id FROM lines WHERE fdate IS NOT NULL AND order_id IS NOT NULL),
months AS (SELECT DISTINCT month FROM orders)
SELECT a.month AS month_a, b.month AS month_b,
       CAST((SELECT count(*) FROM orders x JOIN orders y USING (order_id) WHERE x.month = a.month AND y.month = b.month) AS DOUBLE) AS shared_orders
FROM months a JOIN months b ON a.month < b.month
"""
