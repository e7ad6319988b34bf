"""Reference SQL (DuckDB) for demand forecasts and SKUs bought together."""

from settlekit.operators.bookings_sql import both
from settlekit.operators.dimensions_sql import MAPPING_CTE
from settlekit.operators.orders_sql import amounts_ctes, details_ctes

SKU_DEMAND_FORECAST = both(lambda p: f"""{details_ctes(p).replace('WITH', 'WITH RECURSIVE', 1)},
units AS (SELECT master_sku, CAST(strptime(month || '01', '%Y%m%d') AS DATE) AS month, sum(qty) AS units
          FROM details WHERE master_sku IS NOT NULL GROUP BY ALL),
final AS (SELECT max(month) AS month FROM units),
level AS (
    SELECT master_sku, min(month) AS month, CAST(1 AS BIGINT) AS months, CAST(arg_min(units, month) AS DOUBLE) AS level
    FROM units GROUP BY master_sku
    UNION ALL
    SELECT l.master_sku, CAST(l.month + INTERVAL 1 MONTH AS DATE), months + 1, 0.3 * coalesce(u.units, 0) + 0.7 * level
    FROM level l LEFT JOIN units u ON u.master_sku = l.master_sku AND u.month = l.month + INTERVAL 1 MONTH
    WHERE l.month < (SELECT month FROM final)
)
SELECT '{p}' AS profile, master_sku, strftime(month + INTERVAL 1 MONTH, '%Y%m') AS month, months, level AS forecast_units
FROM level WHERE month = (SELECT month FROM final)
""")

SKUS_BOUGHT_TOGETHER = f"""
WITH RECURSIVE {MAPPING_CTE},
sales AS (
    SELECT order_id, sku FROM ({amounts_ctes('US')} SELECT order_id, sku FROM amounts)
    UNION SELECT order_id, sku FROM ({amounts_ctes('CA')} SELECT order_id, sku FROM amounts)
),
items AS (SELECT DISTINCT order_id, master_sku FROM sales JOIN mapping ON channel_sku = sku WHERE master_sku <> ''),
n AS (SELECT count(*) AS n FROM (SELECT order_id FROM items GROUP BY order_id HAVING count(*) > 1)),
sets AS (
    SELECT order_id, [master_sku] AS skus FROM items
    UNION ALL
    SELECT s.order_id, list_append(skus, master_sku) FROM sets s JOIN items i ON i.order_id = s.order_id AND i.master_sku > skus[-1]
)
SELECT skus AS master_skus, count(*) AS orders, count(*) / (SELECT n FROM n) AS share
FROM sets WHERE len(skus) > 1 GROUP BY skus HAVING count(*) >= 2 AND count(*) >= 0.001 * (SELECT n FROM n)
"""
