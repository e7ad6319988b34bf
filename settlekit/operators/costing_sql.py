"""Reference SQL (DuckDB) for cost allocation, purchases and currencies."""

from settlekit.operators.bookings_sql import both
from settlekit.operators.dimensions_sql import MAPPING_CTE
from settlekit.operators.orders_sql import amounts_ctes
from settlekit.operators.sql_common import LINES, file_base, profile_base, stripped

MONEY = "DECIMAL(18,2)"
DECIMAL = r"'-?[0-9]+(\.[0-9]+)?'"

SHARED_COST_ALLOCATION = both(lambda p: f"""{amounts_ctes(p)}, {profile_base(p)}, {MAPPING_CTE},
shared AS (
    SELECT month, amt, CASE WHEN amount_type = 'Cost of Advertising' THEN 'advertising'
                            WHEN amount_description LIKE 'Storage Fee%' THEN 'storage'
                            WHEN amount_description LIKE 'Subscription Fee%' THEN 'subscription' END AS fee
    FROM base WHERE transaction_type NOT IN ('Order', 'Refund')
),
fees AS (SELECT month, fee, CAST(sum(amt) * 100 AS HUGEINT) AS total FROM shared WHERE fee IS NOT NULL GROUP BY month, fee),
sold AS (SELECT month, master_sku, CAST(sum(product_amount) * 100 AS HUGEINT) AS sales
         FROM amounts LEFT JOIN mapping ON channel_sku = sku GROUP BY ALL HAVING sum(product_amount) > 0),
met AS (SELECT f.*, master_sku, coalesce(sales, 0) AS sales, coalesce(sales, 1) AS w FROM fees f LEFT JOIN sold USING (month)),
shares AS (
    SELECT *, CAST(abs(total) * w // sum(w) OVER g AS HUGEINT) AS whole, CAST(abs(total) * w % sum(w) OVER g AS HUGEINT) AS lost
    FROM met WINDOW g AS (PARTITION BY month, fee)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month, fee ORDER BY lost DESC, master_sku NULLS LAST) AS place,
                  abs(total) - sum(whole) OVER (PARTITION BY month, fee) AS spare FROM shares)
SELECT '{p}' AS profile, month, fee, master_sku, CAST(CAST(sales AS DECIMAL(20,0)) / 100 AS {MONEY}) AS sales,
       CAST(sign(total) * CAST(whole + CASE WHEN place <= spare THEN 1 ELSE 0 END AS BIGINT) / 100 AS {MONEY}) AS amount
FROM ranked
""")

# Each account's settled money and units by day and master SKU; rates by day.
SETTLED = f"""WITH {LINES}, {file_base()}, {MAPPING_CTE},
settled AS (
    SELECT month, master_sku, folder, fdate, amt,
           CASE WHEN transaction_type = 'Order' AND amount_description = 'Principal' AND amount_type = 'ItemPrice'
                THEN coalesce(qty, 0) ELSE 0 END AS units
    FROM fbase LEFT JOIN mapping ON channel_sku = sku WHERE folder IN ('us', 'ca')
),
published AS (
    SELECT upper({stripped('currency')}) AS currency, try_cast(rate_date AS DATE) AS rate_date,
           CAST({stripped('usd_rate')} AS DECIMAL(18,6)) AS rate, row_no
    FROM exchange_rates WHERE regexp_full_match({stripped('usd_rate')}, {DECIMAL})
)"""


def rate_on(currency: str, day: str) -> str:
    return (f"(CASE WHEN {currency} = 'USD' THEN 1 ELSE (SELECT arg_max(rate, (rate_date, row_no)) FROM published r "
            f"WHERE r.currency = {currency} AND r.rate_date <= {day}) END)")


# Every unit sold and every unit received is a row of its own here.
FIFO = f"""
sold AS (
    SELECT month, master_sku, CAST(sum(units) AS BIGINT) AS units FROM settled
    WHERE master_sku IS NOT NULL AND lower(master_sku) <> 'shipping' GROUP BY ALL HAVING sum(units) > 0
),
units_sold AS (
    SELECT month, master_sku, units, row_number() OVER (PARTITION BY master_sku ORDER BY month) AS n
    FROM (SELECT *, unnest(generate_series(1, units)) FROM sold)
),
lots AS (
    SELECT {stripped('sku')} AS master_sku, CAST(received_on AS DATE) AS day, lot_no, upper({stripped('currency')}) AS currency,
           CASE WHEN regexp_full_match({stripped('unit_cost')}, {DECIMAL}) THEN CAST({stripped('unit_cost')} AS DECIMAL(18,6)) END AS cost,
           CAST(regexp_replace(quantity, '\\.0+$', '') AS BIGINT) AS units
    FROM purchase_lots WHERE regexp_full_match(quantity, '[0-9]+(\\.0+)?') AND regexp_full_match(received_on, '\\d{{4}}-\\d\\d-\\d\\d')
),
priced AS (SELECT *, CAST(cost * {rate_on('lots.currency', 'lots.day')} AS DECIMAL(24,8)) AS dollars FROM lots),
units_received AS (
    SELECT master_sku, dollars, row_number() OVER (PARTITION BY master_sku ORDER BY day, lot_no) AS n
    FROM (SELECT *, unnest(generate_series(1, units)) FROM priced)
),
fifo AS (
    SELECT month, master_sku, units, count(*) FILTER (WHERE dollars IS NULL) AS uncosted_units,
           CAST(coalesce(sum(dollars), 0) AS DECIMAL(38,8)) AS cost
    FROM units_sold LEFT JOIN units_received USING (master_sku, n) GROUP BY ALL
)"""

FIFO_COST_OF_SALES = f"{SETTLED}, {FIFO} SELECT month, master_sku, units, uncosted_units, cost FROM fifo"

CONSOLIDATED_PROFIT = f"""{SETTLED}, {FIFO},
cad AS (SELECT fdate, {rate_on("'CAD'", 'd.fdate')} AS rate FROM (SELECT DISTINCT fdate FROM settled) d),
totals AS (
    SELECT month, master_sku, CAST(sum(units) AS BIGINT) AS units,
           CASE WHEN bool_and(folder = 'us' OR rate IS NOT NULL)
                THEN CAST(sum(amt * CASE WHEN folder = 'us' THEN 1 ELSE rate END) AS DECIMAL(38,8)) END AS net_proceeds
    FROM settled LEFT JOIN cad USING (fdate) GROUP BY ALL
),
costed AS (
    SELECT t.*, CASE WHEN t.units <= 0 OR coalesce(lower(t.master_sku) = 'shipping', false) THEN 0
                     WHEN f.uncosted_units = 0 THEN f.cost END AS cost
    FROM totals t LEFT JOIN fifo f ON f.month = t.month AND f.master_sku = t.master_sku
)
SELECT month, master_sku, units, net_proceeds, CAST(cost AS DECIMAL(38,8)) AS cost, CAST(net_proceeds - cost AS DECIMAL(38,8)) AS profit
FROM costed
"""
