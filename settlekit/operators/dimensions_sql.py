"""Reference SQL (DuckDB) for the dimension jobs."""

from settlekit.operators.sql_common import stripped

MAPPING_CTE = f"""
mapping AS (
    SELECT channel_sku, master_sku, row_no FROM (
        SELECT {stripped('channel_sku')} AS channel_sku, {stripped('sku_backup')} AS master_sku, row_no,
               row_number() OVER (PARTITION BY {stripped('channel_sku')} ORDER BY row_no DESC) AS rn
        FROM sku_map
        WHERE channel_sku IS NOT NULL AND {stripped('channel_sku')} <> ''
    ) w WHERE rn = 1
)"""

SKU_MAPPING = f"WITH {MAPPING_CTE} SELECT channel_sku, master_sku, row_no FROM mapping"


def cost_cte(name: str, table: str, cost_col: str) -> str:
    c = stripped(cost_col)
    return f"""
{name} AS (
    SELECT sku, cost, invalid, row_no FROM (
        SELECT {stripped('sku')} AS sku,
               CAST(CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({c} AS DECIMAL(18,6))
                    ELSE 0 END AS DECIMAL(18,6)) AS cost,
               (coalesce({c}, '') <> '' AND NOT regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?')) AS invalid,
               row_no,
               row_number() OVER (PARTITION BY {stripped('sku')} ORDER BY row_no DESC) AS rn
        FROM {table}
        WHERE sku IS NOT NULL AND {stripped('sku')} <> ''
    ) w WHERE rn = 1
)"""


LANDED_CTE = cost_cte("landed", "landed_costs", "landed_cost")
FALLBACK_CTE = cost_cte("fallback", "fallback_costs", "unit_cost")

LANDED_COST_LOOKUP = f"WITH {LANDED_CTE} SELECT sku, cost, invalid, row_no FROM landed"
FALLBACK_COST_LOOKUP = f"WITH {FALLBACK_CTE} SELECT sku, cost, invalid, row_no FROM fallback"


def product_costs_cte(profile: str) -> str:
    unknown = "NULL" if profile == "US" else "0"
    return f"""
costs AS (
    SELECT m.master_sku,
           CAST(CASE WHEN lower(m.master_sku) = 'shipping' THEN 0
                     WHEN l.sku IS NOT NULL THEN l.cost
                     WHEN f.sku IS NOT NULL THEN f.cost
                     ELSE {unknown} END AS DECIMAL(18,6)) AS product_cost,
           CASE WHEN lower(m.master_sku) = 'shipping' THEN 'shipping'
                WHEN l.sku IS NOT NULL THEN 'landed'
                WHEN f.sku IS NOT NULL THEN 'fallback' ELSE 'none' END AS source
    FROM (SELECT DISTINCT master_sku FROM mapping) m
    LEFT JOIN landed l ON l.sku = m.master_sku
    LEFT JOIN fallback f ON f.sku = m.master_sku
)"""


PRODUCT_COSTS = (f"WITH {MAPPING_CTE}, {LANDED_CTE}, {FALLBACK_CTE}, {product_costs_cte('US')} "
                 "SELECT master_sku, product_cost, source FROM costs")
PRODUCT_COSTS_CA = (f"WITH {MAPPING_CTE}, {LANDED_CTE}, {FALLBACK_CTE}, {product_costs_cte('CA')} "
                    "SELECT master_sku, product_cost, source FROM costs")


def _issues(table: str, key_col: str, raw_col: str, with_cost: bool) -> str:
    k = stripped(key_col)
    parts = [f"""
    SELECT '{table}' AS source, row_no, 'blank_key' AS issue, CAST(NULL AS VARCHAR) AS key, {raw_col} AS raw_value
    FROM {table} WHERE {key_col} IS NULL OR {k} = ''""", f"""
    SELECT '{table}', a.row_no, 'overwritten_key', {stripped('a.' + key_col)}, a.{raw_col}
    FROM {table} a
    WHERE a.{key_col} IS NOT NULL AND {stripped('a.' + key_col)} <> ''
      AND EXISTS (SELECT 1 FROM {table} b WHERE {stripped('b.' + key_col)} = {stripped('a.' + key_col)}
                  AND b.row_no > a.row_no)"""]
    if with_cost:
        c = stripped(raw_col)
        parts.append(f"""
    SELECT '{table}', row_no, 'invalid_cost', CASE WHEN {k} <> '' THEN {k} END, {raw_col}
    FROM {table} WHERE coalesce({c}, '') <> '' AND NOT regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?')""")
    return " UNION ALL ".join(parts)


DIMENSION_ISSUES = ("SELECT DISTINCT * FROM (" + " UNION ALL ".join([
    _issues("sku_map", "channel_sku", "sku_backup", False),
    _issues("landed_costs", "sku", "landed_cost", True),
    _issues("fallback_costs", "sku", "unit_cost", True),
]) + ") u")

SKU_MAP_CONFLICTS = f"""
WITH {MAPPING_CTE},
rows AS (
    SELECT {stripped('channel_sku')} AS channel_sku, {stripped('sku_backup')} AS v
    FROM sku_map WHERE channel_sku IS NOT NULL AND {stripped('channel_sku')} <> ''
)
SELECT r.channel_sku, string_agg(DISTINCT v, '|' ORDER BY v) AS "values", count(*) AS rows, m.master_sku AS winner
FROM rows r LEFT JOIN mapping m USING (channel_sku)
GROUP BY r.channel_sku, m.master_sku
HAVING count(DISTINCT v) >= 2
"""

SKU_ALIAS_GROUPS = f"""
WITH RECURSIVE
pairs AS (
    SELECT {stripped('channel_sku')} AS a, {stripped('sku_backup')} AS b FROM sku_map
    WHERE {stripped('channel_sku')} <> '' AND {stripped('sku_backup')} <> ''
),
edges AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
nodes AS (SELECT a AS node FROM edges),
reach(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.node, e.b FROM reach r JOIN edges e ON e.a = r.other
),
fam AS (SELECT node, min(other) AS family FROM reach GROUP BY node)
SELECT node, family, count(*) OVER (PARTITION BY family) AS family_size FROM fam
"""
