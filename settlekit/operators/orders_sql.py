"""Reference SQL (DuckDB) for the order, refund and detail jobs."""

from settlekit.operators.dimensions_sql import MAPPING_CTE
from settlekit.operators.sql_common import AMOUNT_COLUMNS, LINES, amounts_select, order_base, s
from settlekit.operators.tax_sql import JURIS_CTE, tax_code_sql

CA_SHIPPING_TAX = s("Shipping:Tax", "MarketplaceFacilitatorTax-Shipping:ItemWithheldTax")
ZERO = "CAST(0 AS DECIMAL(18,2))"
FULL_SHIPPING_TAX = s("ShippingTax:ItemPrice", "MarketplaceFacilitatorTax-Shipping:ItemWithheldTax",
                      "MarketplaceFacilitatorVATTax-Shipping:ItemWithheldTax",
                      "LowValueGoodsTax-Shipping:ItemWithheldTax",
                      "MarketplaceFacilitatorVAT-Shipping:ItemWithheldTax")


def amounts_ctes(profile: str) -> str:
    return f"WITH {LINES}, {order_base(profile)}, {amounts_select(ZERO if profile == 'US' else CA_SHIPPING_TAX)}"


US_ORDER_AMOUNTS = f"{amounts_ctes('US')} SELECT {AMOUNT_COLUMNS} FROM amounts"
CA_ORDER_AMOUNTS = f"{amounts_ctes('CA')} SELECT {AMOUNT_COLUMNS} FROM amounts"
REFUND_AMOUNTS = (f"WITH {LINES}, {order_base('US', 'Refund', any_type=True)}, {amounts_select(ZERO)} "
                  f"SELECT {AMOUNT_COLUMNS} FROM amounts")
REFUND_AMOUNTS_CA = (f"WITH {LINES}, {order_base('CA', 'Refund', any_type=True)}, {amounts_select(ZERO)} "
                     f"SELECT {AMOUNT_COLUMNS} FROM amounts")
FULL_SHIPPING_TAX_ORDER_AMOUNTS = (f"WITH {LINES}, {order_base('US')}, {amounts_select(FULL_SHIPPING_TAX, 'double')} "
                                   f"SELECT {AMOUNT_COLUMNS} FROM amounts")

ORDER_QUANTITIES = f"""
WITH {LINES}, {order_base('US')}
SELECT source_file, month, order_id, shipment_id, sku, CAST(sum(coalesce(qty, 0)) AS BIGINT) AS quantity
FROM ol WHERE comp = 'Principal:ItemPrice'
GROUP BY source_file, month, order_id, shipment_id, sku
"""

FALLBACK_CTE = """
fb AS (
    SELECT source_file, order_id, shipment_id, sku,
           CAST(sum(coalesce(qty, 0)) AS BIGINT) AS fallback_quantity, count(*) AS withheld_lines
    FROM lines
    WHERE transaction_type = 'Order' AND amount_type = 'ItemWithheldTax'
      AND order_id IS NOT NULL AND shipment_id IS NOT NULL AND sku IS NOT NULL
    GROUP BY source_file, order_id, shipment_id, sku
)"""

FALLBACK_QUANTITIES = (f"WITH {LINES}, {FALLBACK_CTE} "
                       "SELECT source_file, order_id, shipment_id, sku, fallback_quantity FROM fb")

MISSING_QTY_KEYS = f"""
{amounts_ctes('US')}, {FALLBACK_CTE},
q AS (SELECT DISTINCT source_file, month, order_id, shipment_id, sku FROM ol WHERE comp = 'Principal:ItemPrice')
SELECT a.source_file, a.month, a.order_id, a.shipment_id, a.sku,
       EXISTS (SELECT 1 FROM fb WHERE fb.source_file = a.source_file AND fb.order_id = a.order_id
               AND fb.shipment_id = a.shipment_id AND fb.sku = a.sku) AS has_fallback
FROM amounts a
WHERE NOT EXISTS (SELECT 1 FROM q WHERE q.source_file = a.source_file AND q.month = a.month
                  AND q.order_id = a.order_id AND q.shipment_id = a.shipment_id AND q.sku = a.sku)
"""


def details_ctes(profile: str) -> str:
    extra = f", {JURIS_CTE}" if profile == "CA" else ""
    ca_cols = ""
    ca_join = ""
    if profile == "CA":
        ca_cols = (", coalesce(j.jurisdiction, '') AS tax_location, "
                   f"{tax_code_sql('coalesce(j.jurisdiction, ' + chr(39) + chr(39) + ')')} AS tax_code")
        ca_join = "LEFT JOIN juris j ON j.order_id = a.order_id"
    return f"""{amounts_ctes(profile)}, {FALLBACK_CTE}, {MAPPING_CTE}{extra},
details AS (
    SELECT a.source_file, a.month, a.order_id, a.shipment_id, a.sku, a.product_amount, a.product_tax,
           a.tax_rate, a.shipping, a.shipping_tax, a.total_shipping, a.giftwrap, a.giftwrap_tax,
           a.total_amount,
           CAST(CASE WHEN a.principal_lines > 0 THEN a.principal_qty
                     ELSE coalesce(fb.fallback_quantity, 0) END AS BIGINT) AS qty,
           m.master_sku {ca_cols},
           a.principal_lines, fb.fallback_quantity, fb.withheld_lines
    FROM amounts a
    LEFT JOIN fb ON fb.source_file = a.source_file AND fb.order_id = a.order_id
                AND fb.shipment_id = a.shipment_id AND fb.sku = a.sku
    LEFT JOIN mapping m ON m.channel_sku = a.sku
    {ca_join}
)"""


DETAIL_COLUMNS = AMOUNT_COLUMNS + ", qty, master_sku"
US_ORDER_DETAILS = f"{details_ctes('US')} SELECT {DETAIL_COLUMNS} FROM details"
CA_ORDER_DETAILS = f"{details_ctes('CA')} SELECT {DETAIL_COLUMNS}, tax_location, tax_code FROM details"

FALLBACK_DOUBLE_COUNTS = f"""{details_ctes('US')}
SELECT source_file, month, order_id, shipment_id, sku, qty, withheld_lines FROM details
WHERE principal_lines = 0 AND fallback_quantity IS NOT NULL AND withheld_lines >= 2
"""

FLAT_RATE_TAX_ESTIMATE = f"""
WITH {LINES},
fl AS (
    SELECT source_file, line_no, order_id, shipment_id, sku,
           amount_description || ':' || amount_type AS component,
           coalesce(amt, CAST(0 AS DECIMAL(18,2))) AS line_amount
    FROM lines
    WHERE transaction_type = 'Order' AND marketplace_name = 'Amazon.com'
      AND amount_type IN ('ItemPrice', 'ItemWithheldTax', 'Promotion')
)
SELECT source_file, line_no, order_id, shipment_id, sku, component, line_amount,
       line_amount AS product_amount,
       CAST(line_amount * 0.1 AS DECIMAL(20,3)) AS product_tax,
       CAST(line_amount * 1.1 AS DECIMAL(20,3)) AS total_amount,
       line_amount AS shipping,
       CAST(line_amount * 0.05 AS DECIMAL(20,3)) AS shipping_tax,
       CAST(line_amount * 1.05 AS DECIMAL(20,3)) AS total_shipping,
       CASE WHEN line_amount = 0 THEN NULL ELSE CAST(line_amount * 0.1 AS DOUBLE) / CAST(line_amount AS DOUBLE) END AS tax_rate
FROM fl
"""

FACILITATOR_TAX_CHECK = f"""
WITH {LINES}, {order_base('US')},
f AS (
    SELECT source_file, month, order_id, shipment_id, sku,
           {s('Tax:ItemPrice')} AS collected,
           {s('MarketplaceFacilitatorTax-Principal:ItemWithheldTax')} AS withheld
    FROM ol GROUP BY source_file, month, order_id, shipment_id, sku
)
SELECT *, CAST(collected + withheld AS DECIMAL(18,2)) AS net FROM f WHERE collected + withheld <> 0
"""

KEYS_IN_SEVERAL_MONTHS = f"""{amounts_ctes('US')}
SELECT order_id, shipment_id, sku, count(DISTINCT month) AS months, min(month) AS first_month,
       max(month) AS last_month, CAST(sum(total_amount) AS DECIMAL(18,2)) AS total_amount
FROM amounts GROUP BY order_id, shipment_id, sku HAVING count(DISTINCT month) >= 2
"""

def order_report_rows_sql(profile: str) -> str:
    return f"""{details_ctes(profile)}
SELECT row_number() OVER (ORDER BY month, shipment_id, order_id, sku, source_file) AS position,
       source_file, month, order_id, shipment_id, sku
FROM details
"""


ORDER_REPORT_ROWS = order_report_rows_sql("US")
ORDER_REPORT_ROWS_CA = order_report_rows_sql("CA")
