"""The hand-worked settlement through every report of both profiles."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

import golden
from settlekit.operators import dimensions, imports, ledger, orders, summaries, tax


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def dims(spark):
    mapping = dimensions.sku_mapping(golden.sku_map(spark))
    landed = dimensions.cost_lookup(golden.cost_sheet(spark, [("M1", "12.50", 1)]))
    fallback = dimensions.cost_lookup(golden.cost_sheet(spark, [("M1", "99", 1), ("M4", "1", 2)]))
    return mapping, landed, fallback


@pytest.mark.parametrize("repeat", [False, True])
def test_reconciliation_balances_and_ignores_repeats(spark, repeat):
    out = ledger.reconcile_settlements(golden.ledger(spark, "US", repeat)).collect()
    assert [(r.settlement_id, r.line_total, r.control_total, r.is_balanced, r.skipped_lines) for r in out] == [
        (1000, D("140.25"), D("140.25"), True, 0)]


def test_posted_date_bounds(spark):
    out = ledger.posted_date_bounds(golden.ledger(spark, "US")).collect()
    assert [(r.account, str(r.first_date), str(r.last_date), r.valid_lines, r.invalid_lines) for r in out] == [
        ("US", "2025-01-30", "2025-02-02", 13, 1)]


def test_monthly_summary_cells_and_margins(spark):
    out = summaries.monthly_summary(golden.ledger(spark, "US", repeat_block=True))
    got = {(r.month, r.amount_type, r.transaction_type): r.amount for r in out.collect()}
    assert got[("202501", "ItemPrice", "Order")] == D("156.65")
    assert got[("202501", "ItemFees", "Order")] == D("-12.00")
    assert got[("202501", "ItemWithheldTax", "Order")] == D("-3.40")
    assert got[("202501", "Promotion", "Order")] == D("-20.00")
    assert got[("202501", "Grand Total", "Grand Total")] == D("121.25")
    assert got[("202502", "ItemPrice", "Refund")] == D("-40.00")
    assert got[("202502", "Grand Total", "Grand Total")] == D("10.00")
    for (m, a, t), v in got.items():
        if a == "Grand Total" and t != "Grand Total":
            assert v == sum(x for (m2, a2, t2), x in got.items() if m2 == m and t2 == t and a2 != "Grand Total")


@pytest.mark.parametrize("profile,ship_tax", [("US", ("0.00", "0.00")), ("CA", ("0.65", "-0.40"))])
def test_order_details(spark, dims, profile, ship_tax):
    mapping, _, _ = dims
    juris = tax.order_jurisdictions(golden.tax_report(spark)) if profile == "CA" else None
    det = orders.order_details(golden.ledger(spark, profile, True), mapping, profile, jurisdictions=juris)
    got = rows(det, "month", "order_id", "product_amount", "product_tax", "tax_rate", "shipping",
               "shipping_tax", "total_amount", "qty", "master_sku")
    assert got == [
        ("202501", "A", D("80.00"), D("10.00"), "12%", D("5.00"), D(ship_tax[0]), D("90.00"), 2, "M1"),
        ("202501", "B", D("0.00"), D("-3.00"), "0%", D("0.00"), D(ship_tax[1]), D("-3.00"), 2, "M1"),
        ("202501", "C", D("30.00"), D("0.00"), "0%", D("4.00"), D("0.00"), D("30.00"), 1, None),
        ("202502", "E", D("50.00"), D("0.00"), "0%", D("0.00"), D("0.00"), D("50.00"), 4, "M3"),
    ]
    if profile == "CA":
        assert rows(det, "order_id", "tax_location", "tax_code") == [
            ("A", "Ontario", "HST ON"), ("B", "Quebec", "GST"), ("C", "Yukon", ""), ("E", "", "")]


def test_us_import(spark, dims):
    mapping, landed, fallback = dims
    det = orders.order_details(golden.ledger(spark, "US"), mapping, "US")
    costs = dimensions.product_costs(mapping, landed, fallback, "US")
    got = rows(imports.order_import(det, costs, "US"), "month", "master_sku", "is_shipping", "total_qty",
               "total_amount", "product_rate", "product_cost", "total_cost")
    assert got == [
        ("202501", "M1", False, 4, D("87.00"), D("21.75"), D("12.5"), D("50")),
        ("202501", "Shipping", True, 1, D("9.00"), D("9.00"), D("0"), D("0")),
        ("202502", "M3", False, 4, D("50.00"), D("12.50"), None, None),
    ]


def test_ca_import(spark, dims):
    mapping, landed, fallback = dims
    juris = tax.order_jurisdictions(golden.tax_report(spark))
    det = orders.order_details(golden.ledger(spark, "CA"), mapping, "CA", jurisdictions=juris)
    costs = dimensions.product_costs(mapping, landed, fallback, "CA")
    got = rows(imports.order_import(det, costs, "CA"), "month", "master_sku", "tax_code", "total_qty",
               "total_amount", "product_rate", "product_cost", "total_cost")
    assert got == [
        ("202501", "M1", "GST", 2, D("-3.00"), D("-1.50"), D("12.5"), D("25")),
        ("202501", "M1", "HST ON", 2, D("90.00"), D("45.00"), D("12.5"), D("25")),
        ("202501", "Shipping", "", 1, D("4.00"), D("4.00"), D("0"), D("0")),
        ("202501", "Shipping", "GST", 1, D("-0.40"), D("-0.40"), D("0"), D("0")),
        ("202501", "Shipping", "HST ON", 1, D("5.65"), D("5.65"), D("0"), D("0")),
        ("202502", "M3", "", 4, D("50.00"), D("12.50"), D("0"), D("0")),
    ]


def test_refund_amounts_keep_signs_and_print_zero_rate(spark):
    got = rows(orders.refund_amounts(golden.ledger(spark, "US"), "US"), "month", "order_id", "product_amount",
               "total_amount", "tax_rate")
    assert got == [("202502", "A", D("-40.00"), D("-40.00"), "0%")]


def test_missing_qty_keys_and_double_counts(spark, dims):
    mapping, _, _ = dims
    raw = golden.ledger(spark, "US")
    assert rows(orders.missing_qty_keys(raw, "US"), "month", "order_id", "has_fallback") == [("202501", "B", True)]
    assert rows(orders.fallback_double_counts(raw, mapping), "order_id", "qty", "withheld_lines") == [("B", 2, 2)]


def test_fused_units_equal_separate_quantity_join(spark, dims):
    """Order details carry units from the amount aggregate; joining the
    standalone quantity and fallback tables gives the same units."""
    mapping, _, _ = dims
    raw = golden.ledger(spark, "US", True)
    det = orders.order_details(raw, mapping, "US").select(*orders.LINE_KEY, "qty")
    q = orders.order_quantities(raw, "US")
    fb = orders.fallback_quantities(raw)
    amounts = orders.order_amounts(raw, "US").select(*orders.LINE_KEY)
    from pyspark.sql import functions as F
    joined = (amounts.join(q, orders.LINE_KEY, "left").join(fb, orders.ORDER_KEY, "left")
              .select(*orders.LINE_KEY, F.coalesce("quantity", "fallback_quantity", F.lit(0)).alias("qty")))
    assert sorted(det.collect()) == sorted(joined.collect())


def test_wide_summary_matches_long_summary(spark):
    long = summaries.monthly_summary(golden.ledger(spark, "US"))
    wide = summaries.monthly_summary_wide(long).collect()
    cells = {(r.month, r.amount_type, r.transaction_type): r.amount for r in long.collect()}
    for row in wide:
        for ttype in ("Order", "Refund", "Grand Total"):
            assert row[ttype] == cells.get((row.month, row.amount_type, ttype), D("0"))
    assert [(r.month, r.amount_type) for r in wide][-1] == ("202502", "Grand Total")


def test_report_run_stops_on_empty_cost_sheet(spark, tmp_path):
    from settlekit.plans import reports
    from settlekit.sources.tables import open_tables
    golden.ledger(spark, "US").write.parquet(str(tmp_path / "settlement_lines.parquet"))
    golden.sku_map(spark).write.parquet(str(tmp_path / "sku_map.parquet"))
    golden.cost_sheet(spark, [("M1", "1", 1)]).write.parquet(str(tmp_path / "landed_costs.parquet"))
    golden.cost_sheet(spark, []).write.parquet(str(tmp_path / "fallback_costs.parquet"))
    with pytest.raises(reports.EmptyCostSheet):
        reports.build_reports(open_tables(spark, str(tmp_path)), "US")
