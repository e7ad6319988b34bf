"""Laws the reports obey whatever the data: layout independence, month
additivity, row-count preservation and money conservation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from support import data_dir
from settlekit.operators import dimensions, imports, orders, summaries
from settlekit.profiles import DateRange
from settlekit.sources.tables import open_tables


def _month_ranges():
    months = []
    for y, m in ((2025, i) for i in range(1, 13)):
        start = dt.date(y, m, 1)
        end = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1))
        months.append(DateRange(start, end))
    return months


def test_results_survive_repartitioning(spark):
    raw = open_tables(spark, data_dir("sf0.01")).settlement_lines
    shuffled = raw.repartition(11, "amount")
    assert sorted(summaries.monthly_summary(raw).collect()) == sorted(summaries.monthly_summary(shuffled).collect())
    assert sorted(orders.order_amounts(raw, "CA").collect()) == sorted(orders.order_amounts(shuffled, "CA").collect())


def test_multi_month_run_is_union_of_single_months(spark):
    t = open_tables(spark, data_dir("sf0.01"))
    mapping = dimensions.sku_mapping(t.sku_map)
    whole = orders.order_details(t.settlement_lines, mapping, "US", DateRange(dt.date(2025, 1, 1), dt.date(2025, 12, 31)))
    parts = None
    for rng in _month_ranges():
        part = orders.order_details(t.settlement_lines, mapping, "US", rng)
        parts = part if parts is None else parts.unionByName(part)
    assert sorted(whole.collect()) == sorted(parts.collect())


def test_details_keep_amount_rows_and_import_conserves_money(spark):
    t = open_tables(spark, data_dir("sf0.01"))
    mapping = dimensions.sku_mapping(t.sku_map)
    raw = t.settlement_lines
    details = orders.order_details(raw, mapping, "US")
    assert details.count() == orders.order_amounts(raw, "US").count()
    costs = dimensions.product_costs(mapping, dimensions.cost_lookup(t.landed_costs),
                                     dimensions.cost_lookup(t.fallback_costs), "US")
    imp = imports.order_import(details, costs, "US")
    got = {r.month: r.total for r in imp.groupBy("month").agg(F.sum("total_amount").alias("total")).collect()}
    mapped = F.when(F.col("master_sku").isNotNull(), F.col("total_amount")).otherwise(0)
    want = {r.month: r.total for r in details.groupBy("month")
            .agg((F.sum(mapped) + F.sum("total_shipping")).alias("total")).collect()}
    assert got == {m: v for m, v in want.items() if v != 0 or m in got}
