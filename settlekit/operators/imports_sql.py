"""Reference SQL (DuckDB) for the import, roll-up and tax-by-code jobs."""

from settlekit.operators.dimensions_sql import FALLBACK_CTE as FALLBACK_COST_CTE
from settlekit.operators.dimensions_sql import LANDED_CTE, MAPPING_CTE, product_costs_cte
from settlekit.operators.orders_sql import CA_SHIPPING_TAX, details_ctes
from settlekit.operators.sql_common import LINES, amounts_select, half_even_div, order_base


def rate_sql(amount: str, qty: str) -> str:
    cents = f"CAST(round({amount} * 100) AS HUGEINT)"
    return (f"CAST(CASE WHEN {qty} > 0 THEN CAST({half_even_div(cents, qty)} AS DECIMAL(38,0)) / 100 "
            f"ELSE 0 END AS DECIMAL(18,2))")


def import_sql(profile: str) -> str:
    tc = ", tax_code" if profile == "CA" else ""
    return f"""{details_ctes(profile)}, {LANDED_CTE}, {FALLBACK_COST_CTE}, {product_costs_cte(profile)},
prod AS (
    SELECT month, master_sku{tc}, CAST(sum(qty) AS BIGINT) AS total_qty,
           CAST(sum(total_amount) AS DECIMAL(18,2)) AS total_amount
    FROM details WHERE master_sku IS NOT NULL GROUP BY month, master_sku{tc}
),
ship AS (
    SELECT month{tc}, CAST(sum(total_shipping) AS DECIMAL(18,2)) AS s
    FROM details GROUP BY month{tc} HAVING sum(total_shipping) <> 0
)
SELECT p.month, p.master_sku, false AS is_shipping, p.total_qty, p.total_amount,
       {rate_sql('p.total_amount', 'p.total_qty')} AS product_rate,
       c.product_cost, CAST(c.product_cost * p.total_qty AS DECIMAL(38,8)) AS total_cost{', p.tax_code' if tc else ''}
FROM prod p LEFT JOIN costs c ON c.master_sku = p.master_sku
UNION ALL
SELECT month, 'Shipping', true, 1, s, s, CAST(0 AS DECIMAL(18,6)), CAST(0 AS DECIMAL(38,8)){', tax_code' if tc else ''}
FROM ship
"""


US_ORDER_IMPORT = import_sql("US")
CA_ORDER_IMPORT = import_sql("CA")

SKU_ROLLUP = f"""{details_ctes('US')}
SELECT month, master_sku, '' AS tax_code, CAST(sum(qty) AS BIGINT) AS total_qty,
       CAST(sum(total_amount) AS DECIMAL(18,2)) AS total_amount, count(*) AS lines
FROM details WHERE master_sku IS NOT NULL GROUP BY month, master_sku
"""

SKU_ROLLUP_CA = f"""{details_ctes('CA')}
SELECT month, master_sku, tax_code, CAST(sum(qty) AS BIGINT) AS total_qty,
       CAST(sum(total_amount) AS DECIMAL(18,2)) AS total_amount, count(*) AS lines
FROM details WHERE master_sku IS NOT NULL GROUP BY month, master_sku, tax_code
"""

IMPORT_ROWS_WITHOUT_COST = f"""
WITH imp AS ({US_ORDER_IMPORT})
SELECT month, master_sku, total_qty, total_amount FROM imp WHERE NOT is_shipping AND product_cost IS NULL
"""

SALES_CTE = f"""
imp AS ({US_ORDER_IMPORT}),
sales AS (
    SELECT month, master_sku, CAST(sum(total_qty) AS BIGINT) AS total_qty,
           CAST(sum(total_amount) AS DECIMAL(18,2)) AS total_amount,
           CASE WHEN count(*) = count(total_cost) THEN CAST(sum(total_cost) AS DECIMAL(38,8)) END AS total_cost
    FROM imp WHERE NOT is_shipping GROUP BY month, master_sku
)"""

GROSS_MARGIN_BY_MASTER_SKU = f"""
WITH {SALES_CTE}
SELECT month, master_sku, total_qty, total_amount, total_cost,
       CAST(total_amount - total_cost AS DECIMAL(38,8)) AS margin,
       CASE WHEN total_amount = 0 OR total_cost IS NULL THEN NULL
            ELSE CAST(total_amount - total_cost AS DOUBLE) / CAST(total_amount AS DOUBLE) END AS margin_pct
FROM sales
"""

TOP_MASTER_SKUS_BY_MONTH = f"""
WITH {SALES_CTE},
ranked AS (
    SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY total_amount DESC, master_sku) AS INTEGER) AS rank,
           master_sku, total_amount, total_qty
    FROM sales
)
SELECT * FROM ranked WHERE rank <= 10
"""

MONTH_OVER_MONTH_BY_MASTER_SKU = f"""
WITH {SALES_CTE}
SELECT a.month, a.master_sku, a.total_amount, b.total_amount AS prev_amount,
       CAST(a.total_amount - b.total_amount AS DECIMAL(18,2)) AS change,
       CASE WHEN b.total_amount IS NULL OR b.total_amount = 0 THEN NULL
            ELSE CAST(a.total_amount - b.total_amount AS DOUBLE) / CAST(b.total_amount AS DOUBLE) END AS change_pct
FROM sales a
LEFT JOIN sales b ON b.master_sku = a.master_sku
 AND b.month = strftime(CAST(strptime(a.month || '01', '%Y%m%d') AS DATE) - INTERVAL 1 MONTH, '%Y%m')
"""

UNMAPPED_SKUS = f"""{details_ctes('US')}
SELECT d.month, d.sku, count(*) AS lines, CAST(sum(qty) AS BIGINT) AS qty,
       CAST(sum(total_amount) AS DECIMAL(18,2)) AS total_amount,
       CAST(sum(total_shipping) AS DECIMAL(18,2)) AS total_shipping,
       EXISTS (SELECT 1 FROM mapping m WHERE m.channel_sku = regexp_replace(d.sku, '^[\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]+|[\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]+$', '', 'g')) AS stripped_match
FROM details d WHERE master_sku IS NULL GROUP BY d.month, d.sku
"""

REFUND_RATE_BY_MASTER_SKU = f"""
WITH {LINES},
{order_base('US')}, {amounts_select('CAST(0 AS DECIMAL(18,2))')},
{order_base('US', 'Refund', any_type=True).replace('ol AS', 'rl AS')},
rf AS (
    SELECT month, sku,
           CAST(sum(CASE WHEN comp IN ('Principal:ItemPrice', 'Principal:Promotion') THEN amt ELSE 0 END)
                AS DECIMAL(18,2)) AS product_amount
    FROM rl GROUP BY source_file, month, order_id, shipment_id, sku
),
{MAPPING_CTE},
oo AS (SELECT a.month, m.master_sku, CAST(sum(a.product_amount) AS DECIMAL(18,2)) AS ordered
       FROM amounts a LEFT JOIN mapping m ON m.channel_sku = a.sku GROUP BY a.month, m.master_sku),
rr AS (SELECT rf.month, m.master_sku, CAST(-sum(rf.product_amount) AS DECIMAL(18,2)) AS refunded
       FROM rf LEFT JOIN mapping m ON m.channel_sku = rf.sku GROUP BY rf.month, m.master_sku)
SELECT coalesce(oo.month, rr.month) AS month, coalesce(oo.master_sku, rr.master_sku) AS master_sku,
       CAST(coalesce(ordered, 0) AS DECIMAL(18,2)) AS ordered,
       CAST(coalesce(refunded, 0) AS DECIMAL(18,2)) AS refunded,
       CASE WHEN coalesce(ordered, 0) = 0 THEN NULL
            ELSE CAST(coalesce(refunded, 0) AS DOUBLE) / CAST(ordered AS DOUBLE) END AS refund_rate
FROM oo FULL JOIN rr ON oo.month = rr.month AND oo.master_sku IS NOT DISTINCT FROM rr.master_sku
"""

CA_ORDERS_WITHOUT_JURISDICTION = f"""{details_ctes('CA')}
SELECT d.source_file, d.month, d.order_id, d.shipment_id, d.sku,
       CASE WHEN j.order_id IS NULL THEN 'no_report_row' ELSE 'unmapped_name' END AS reason,
       d.tax_location AS jurisdiction, d.total_amount, d.total_shipping
FROM details d LEFT JOIN juris j ON j.order_id = d.order_id
WHERE d.tax_code = ''
"""

CA_TAX_BY_CODE = f"""{details_ctes('CA')}
SELECT month, tax_code, CAST(sum(product_amount + shipping + giftwrap) AS DECIMAL(18,2)) AS taxable,
       CAST(sum(product_tax) AS DECIMAL(18,2)) AS product_tax,
       CAST(sum(shipping_tax) AS DECIMAL(18,2)) AS shipping_tax,
       CAST(sum(giftwrap_tax) AS DECIMAL(18,2)) AS giftwrap_tax, count(*) AS lines
FROM details GROUP BY month, tax_code
"""

SHIPPING_BY_TAX_CODE = f"""{details_ctes('CA')}
SELECT month, tax_code, CAST(sum(total_shipping) AS DECIMAL(18,2)) AS total_shipping, count(*) AS lines
FROM details GROUP BY month, tax_code HAVING sum(total_shipping) <> 0
"""

TAX_REPORT_VS_LEDGER = f"""
WITH {LINES}, {order_base('CA')}, {amounts_select(CA_SHIPPING_TAX)},
rep AS (
    SELECT order_id, CAST(sum(CASE WHEN regexp_full_match(tax_amount, '-?[0-9]+(\\.[0-9]+)?')
                                   THEN CAST(tax_amount AS DECIMAL(18,2)) ELSE 0 END) AS DECIMAL(18,2)) AS reported_tax
    FROM tax_report GROUP BY order_id
),
st AS (SELECT order_id, CAST(sum(product_tax + shipping_tax) AS DECIMAL(18,2)) AS settled_tax
       FROM amounts GROUP BY order_id)
SELECT coalesce(rep.order_id, st.order_id) AS order_id, reported_tax, settled_tax,
       CAST(settled_tax - reported_tax AS DECIMAL(18,2)) AS difference
FROM rep FULL JOIN st ON rep.order_id = st.order_id
"""

