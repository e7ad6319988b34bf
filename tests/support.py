"""Test helpers: the input-table folders and a comparison of job results
with their reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
import sys
from collections import Counter
from decimal import Decimal

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

TABLES = ("settlement_lines", "sku_map", "landed_costs", "fallback_costs", "tax_report", "file_arrivals",
          "late_settlement_lines", "purchase_lots", "exchange_rates")


def data_dir(name: str) -> str:
    """A folder of input tables under the folder named by TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 7) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalised_rows(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck(root: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_matches_sql(df, sql: str, root: str):
    """The job's rows equal the reference SQL's rows as multisets, with the
    same column names in the same order."""
    con = duck(root)
    res = con.execute(sql)
    sql_cols = [d[0] for d in res.description]
    expected = normalised_rows(res.fetchall())
    assert df.columns == sql_cols, f"columns differ: {df.columns} vs {sql_cols}"
    got = normalised_rows(df.collect())
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}")
