"""Reference SQL (DuckDB) for the tax report jobs."""

from settlekit.operators.sql_common import stripped


def tax_code_sql(col: str) -> str:
    return f"""(CASE upper({col})
        WHEN 'MANITOBA' THEN 'GST' WHEN 'SASKATCHEWAN' THEN 'GST' WHEN 'ALBERTA' THEN 'GST'
        WHEN 'QUEBEC' THEN 'GST' WHEN 'BRITISH COLUMBIA' THEN 'GST' WHEN 'NUNAVUT' THEN 'GST'
        WHEN 'NORTHWEST TERRITORIES' THEN 'GST' WHEN 'YUKON TERRITORY' THEN 'GST'
        WHEN 'NEW BRUNSWICK' THEN 'HST NB 2016' WHEN 'ONTARIO' THEN 'HST ON'
        WHEN 'NOVA SCOTIA' THEN 'HST NS 2025' WHEN 'PRINCE EDWARD ISLAND' THEN 'HST PEI'
        WHEN 'NEWFOUNDLAND AND LABRADOR' THEN 'HST NL 2016' ELSE '' END)"""


JURIS_CTE = f"""
juris AS (
    SELECT order_id, jurisdiction, row_no FROM (
        SELECT {stripped('order_id')} AS order_id, {stripped('jurisdiction_name')} AS jurisdiction, row_no,
               row_number() OVER (PARTITION BY {stripped('order_id')} ORDER BY row_no DESC) AS rn
        FROM tax_report
        WHERE jurisdiction_level = 'State' AND {stripped('order_id')} <> ''
          AND {stripped('jurisdiction_name')} <> ''
    ) w WHERE rn = 1
)"""

READ_TAX_REPORT = ("SELECT row_no, order_id, jurisdiction_level, jurisdiction_name, tax_type, tax_amount "
                   "FROM tax_report")

STATE_TAX_ROWS = """
SELECT row_no, order_id, jurisdiction_level, jurisdiction_name, marketplace_id, transaction_type,
       tax_calculation_date, ship_to_postal_code, taxable_amount, tax_amount, tax_rate, tax_type
FROM tax_report WHERE jurisdiction_level = 'State'
"""

ORDER_JURISDICTIONS = f"WITH {JURIS_CTE} SELECT order_id, jurisdiction, row_no FROM juris"

ORDER_TAX_CODES = (f"WITH {JURIS_CTE} SELECT order_id, jurisdiction, {tax_code_sql('jurisdiction')} AS tax_code "
                   "FROM juris")

CONFLICTING_JURISDICTIONS = f"""
WITH {JURIS_CTE},
names AS (
    SELECT {stripped('order_id')} AS order_id, upper({stripped('jurisdiction_name')}) AS name
    FROM tax_report
    WHERE jurisdiction_level = 'State' AND {stripped('order_id')} <> '' AND {stripped('jurisdiction_name')} <> ''
)
SELECT n.order_id, string_agg(DISTINCT name, '|' ORDER BY name) AS names, j.jurisdiction AS chosen
FROM names n LEFT JOIN juris j USING (order_id)
GROUP BY n.order_id, j.jurisdiction
HAVING count(DISTINCT name) >= 2
"""
