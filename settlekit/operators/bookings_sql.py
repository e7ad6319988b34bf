"""Reference SQL (DuckDB) for the booking and pricing jobs."""

from settlekit.operators.dimensions_sql import FALLBACK_CTE, LANDED_CTE, MAPPING_CTE, product_costs_cte
from settlekit.operators.imports_sql import CA_ORDER_IMPORT, US_ORDER_IMPORT, rate_sql
from settlekit.operators.ledger_sql import QUARANTINE_BAD_LINES, RECONCILE_SETTLEMENTS, SETTLEMENT_CONTROL_ROWS
from settlekit.operators.orders_sql import details_ctes
from settlekit.operators.sql_common import LINES, amounts_select, file_base, order_base
from settlekit.operators.tax_sql import JURIS_CTE, tax_code_sql

MONEY = "DECIMAL(18,2)"


def both(select) -> str:
    """The rows of ``select(profile)`` for both accounts."""
    return " UNION ALL ".join(f"SELECT * FROM ({select(p)}) AS {p.lower()}_rows" for p in ("US", "CA"))


def code(profile: str) -> str:
    return "tax_code" if profile == "CA" else "''"


FEE_RATE_BY_MASTER_SKU = both(lambda p: f"""
WITH {LINES}, {order_base(p)}, {amounts_select('CAST(0 AS DECIMAL(18,2))')}, {MAPPING_CTE},
parts AS (
    SELECT month, sku, product_amount AS sale, 0 AS fee FROM amounts
    UNION ALL
    SELECT strftime({p.lower()}_date, '%Y%m'), sku, 0, -amt FROM lines
    WHERE transaction_type = 'Order' AND amount_type = 'ItemFees' AND amt IS NOT NULL AND {p.lower()}_date IS NOT NULL
      AND marketplace_name = '{'Amazon.com' if p == 'US' else 'Amazon.ca'}'
      AND order_id IS NOT NULL AND shipment_id IS NOT NULL AND sku IS NOT NULL
)
SELECT '{p}' AS profile, month, master_sku, CAST(sum(sale) AS {MONEY}) AS sales, CAST(sum(fee) AS {MONEY}) AS fees,
       CASE WHEN sum(sale) <> 0 THEN CAST(sum(fee) AS DOUBLE) / CAST(sum(sale) AS DOUBLE) END AS fee_rate
FROM parts LEFT JOIN mapping ON channel_sku = sku GROUP BY month, master_sku
""")


def refund_import_sql(profile: str) -> str:
    refunds = order_base(profile, "Refund", any_type=True).replace("AND shipment_id IS NOT NULL", "")
    juris = f", {JURIS_CTE}" if profile == "CA" else ""
    tax_code = tax_code_sql("coalesce(j.jurisdiction, '')") if profile == "CA" else "''"
    join = "LEFT JOIN juris j ON j.order_id = a.order_id" if profile == "CA" else ""
    return f"""
WITH {LINES}, {refunds}, {amounts_select('CAST(0 AS DECIMAL(18,2))')}, {MAPPING_CTE}{juris},
r AS (SELECT a.*, m.master_sku, {tax_code} AS tax_code FROM amounts a LEFT JOIN mapping m ON m.channel_sku = a.sku {join})
SELECT '{profile}' AS profile, month, master_sku, tax_code, false AS is_shipping, count(*) AS lines,
       CAST(sum(total_amount) AS {MONEY}) AS total_amount
FROM r WHERE master_sku IS NOT NULL GROUP BY month, master_sku, tax_code
UNION ALL
SELECT '{profile}', month, 'Shipping', tax_code, true, count(*), CAST(sum(total_shipping) AS {MONEY})
FROM r GROUP BY month, tax_code HAVING sum(total_shipping) <> 0
"""


REFUND_IMPORT = both(refund_import_sql)

IMPORT_BY_SETTLEMENT = both(lambda p: f"""{details_ctes(p)}, {LANDED_CTE}, {FALLBACK_CTE}, {product_costs_cte(p)},
sf AS (SELECT source_file, min(settlement_id) AS settlement_id FROM settlement_lines GROUP BY source_file),
d AS (SELECT settlement_id, month, master_sku, {code(p)} AS code, qty, total_amount, total_shipping
      FROM details JOIN sf USING (source_file)),
prod AS (SELECT settlement_id, month, master_sku, code, CAST(sum(qty) AS BIGINT) AS q, CAST(sum(total_amount) AS {MONEY}) AS a
         FROM d WHERE master_sku IS NOT NULL GROUP BY ALL),
ship AS (SELECT settlement_id, month, code, CAST(sum(total_shipping) AS {MONEY}) AS s
         FROM d GROUP BY ALL HAVING sum(total_shipping) <> 0)
SELECT '{p}' AS profile, settlement_id, month, master_sku, code AS tax_code, false AS is_shipping, q AS total_qty,
       a AS total_amount, {rate_sql('a', 'q')} AS product_rate, product_cost,
       CAST(product_cost * q AS DECIMAL(38,8)) AS total_cost
FROM prod LEFT JOIN costs USING (master_sku)
UNION ALL
SELECT '{p}', settlement_id, month, 'Shipping', code, true, 1, s, s, 0, 0 FROM ship
""")

IMPORT_ADJUSTMENTS = both(lambda p: f"""{details_ctes(p)},
fa AS (SELECT source_file, min(received_at) AS arrived FROM file_arrivals GROUP BY source_file),
d AS (
    SELECT month, master_sku, {code(p)} AS code, qty, total_amount, total_shipping,
           coalesce(arrived < make_timestamptz(year(n), month(n), 6, 0, 0, 0, 'UTC'), false) AS on_time
    FROM (SELECT *, CAST(strptime(month || '01', '%Y%m%d') AS DATE) + INTERVAL 1 MONTH AS n FROM details)
    LEFT JOIN fa USING (source_file)
),
x AS (
    SELECT month, master_sku, code, false AS is_shipping, coalesce(sum(qty) FILTER (WHERE on_time), 0) AS fq,
           coalesce(sum(total_amount) FILTER (WHERE on_time), 0) AS f, sum(qty) AS cq, sum(total_amount) AS c
    FROM d WHERE master_sku IS NOT NULL GROUP BY month, master_sku, code
    UNION ALL
    SELECT month, 'Shipping', code, true, CASE WHEN f <> 0 THEN 1 ELSE 0 END, f, CASE WHEN c <> 0 THEN 1 ELSE 0 END, c
    FROM (SELECT month, code, coalesce(sum(total_shipping) FILTER (WHERE on_time), 0) AS f, sum(total_shipping) AS c
          FROM d GROUP BY month, code)
)
SELECT '{p}' AS profile, month, master_sku, code AS tax_code, is_shipping, CAST(fq AS BIGINT) AS filed_qty,
       CAST(f AS {MONEY}) AS filed_amount, CAST(cq AS BIGINT) AS current_qty, CAST(c AS {MONEY}) AS current_amount,
       CAST(cq - fq AS BIGINT) AS qty_change, CAST(c - f AS {MONEY}) AS amount_change
FROM x WHERE fq <> cq OR f <> c
""")

PROFIT_BY_MASTER_SKU = both(lambda p: f"""
WITH {LINES}, {file_base()}, {MAPPING_CTE}, {LANDED_CTE}, {FALLBACK_CTE}, {product_costs_cte(p)},
x AS (
    SELECT month, master_sku, amt, coalesce(amount_type = 'ItemFees', false) AS fee, transaction_type AS t,
           CASE WHEN t = 'Order' AND amount_description = 'Principal' AND amount_type = 'ItemPrice' THEN coalesce(qty, 0) ELSE 0 END AS u
    FROM fbase LEFT JOIN mapping ON channel_sku = sku WHERE folder = '{p.lower()}'
),
g AS (
    SELECT month, master_sku, coalesce(sum(amt) FILTER (WHERE t = 'Order' AND NOT fee), 0) AS sales,
           coalesce(sum(amt) FILTER (WHERE t = 'Order' AND fee), 0) AS fees,
           coalesce(sum(amt) FILTER (WHERE t = 'Refund'), 0) AS refunds,
           coalesce(sum(amt) FILTER (WHERE t NOT IN ('Order', 'Refund')), 0) AS other, sum(amt) AS net, CAST(sum(u) AS BIGINT) AS units
    FROM x GROUP BY month, master_sku
),
c AS (SELECT g.*, CAST(CASE WHEN units = 0 THEN 0 ELSE units * product_cost END AS DECIMAL(38,8)) AS cost
      FROM g LEFT JOIN costs USING (master_sku))
SELECT '{p}' AS account, month, master_sku, CAST(sales AS {MONEY}) AS sales, CAST(fees AS {MONEY}) AS fees,
       CAST(refunds AS {MONEY}) AS refunds, CAST(other AS {MONEY}) AS other, CAST(net AS {MONEY}) AS net_proceeds, units, cost,
       CAST(net - cost AS DECIMAL(38,8)) AS profit
FROM c
""")

MONTH_CLOSE_READINESS = both(lambda p: f"""{details_ctes(p)}, {LANDED_CTE}, {FALLBACK_CTE}, {product_costs_cte(p)},
met AS (SELECT DISTINCT strftime(fdate, '%Y%m') AS month, settlement_id FROM lines WHERE folder = '{p.lower()}' AND fdate IS NOT NULL),
balance AS (SELECT settlement_id, is_balanced FROM ({RECONCILE_SETTLEMENTS})),
bad AS (SELECT settlement_id, count(*) AS n FROM ({QUARANTINE_BAD_LINES}) GROUP BY settlement_id),
months AS (
    SELECT month, count(settlement_id) AS settlements,
           count(*) FILTER (WHERE settlement_id IS NOT NULL AND is_balanced IS NOT TRUE) AS unbalanced,
           coalesce(sum(n), 0) AS bad_lines, CAST(strptime(month || '01', '%Y%m%d') AS DATE) AS first_day
    FROM met LEFT JOIN balance USING (settlement_id) LEFT JOIN bad USING (settlement_id) GROUP BY month
),
periods AS (SELECT CAST(start_time AS DATE) AS a, CAST(end_time AS DATE) AS b FROM ({SETTLEMENT_CONTROL_ROWS})
            WHERE regexp_extract(source_file, '^(?:.*/)?(us|ca)/', 1) = '{p.lower()}'),
days AS (SELECT month, CAST(unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY)) AS DATE) AS day FROM months),
gaps AS (SELECT month, count(*) AS n FROM days WHERE NOT EXISTS (SELECT 1 FROM periods WHERE day BETWEEN a AND b) GROUP BY month),
checks AS (
    SELECT m.month, settlements, unbalanced, CAST(bad_lines AS BIGINT) AS bad_lines, coalesce(g.n, 0) AS uncovered_days,
           (SELECT count(*) FROM details d WHERE d.month = m.month AND master_sku IS NULL) AS unmapped_lines,
           (SELECT count(DISTINCT d.master_sku) FROM details d JOIN costs c ON c.master_sku = d.master_sku
            WHERE d.month = m.month AND source = 'none') AS uncosted_skus,
           {"(SELECT count(*) FROM details d WHERE d.month = m.month AND tax_code = '')" if p == 'CA' else '0'} AS untaxed_lines
    FROM months m LEFT JOIN gaps g ON g.month = m.month
)
SELECT '{p}' AS account, *, unbalanced + bad_lines + uncovered_days + unmapped_lines + uncosted_skus + untaxed_lines = 0 AS is_ready
FROM checks
""")

US_CODED, CA_CODED = (f"SELECT '{p}' AS profile, month, master_sku, {code(p)} AS tax_code, is_shipping, total_qty, total_amount, "
                      f"product_rate, product_cost, total_cost FROM ({sql})" for p, sql in (("US", US_ORDER_IMPORT), ("CA", CA_ORDER_IMPORT)))
ORDER_IMPORTS = f"{US_CODED} UNION ALL {CA_CODED}"
IMPORT_REPORT_ROWS = f"""
SELECT profile, row_number() OVER (PARTITION BY profile ORDER BY month, is_shipping, master_sku, tax_code) AS position,
       month, master_sku, tax_code, is_shipping, total_qty, total_amount, product_rate, product_cost, total_cost
FROM ({ORDER_IMPORTS})
"""
