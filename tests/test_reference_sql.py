"""Every job with a fixed definition matches its reference SQL, on the
regular tables and on the small tables full of nulls and repeats."""

from __future__ import annotations

import pytest

from support import assert_matches_sql, data_dir
from settlekit.operators import (
    bookings_sql, costing_sql, dimensions_sql, filed_sql, imports_sql, ledger_sql, orders_sql, planning_sql, tax_sql, timelines_sql,
)
from settlekit.plans import jobs

CASES = [
    ("sku_mapping", jobs.sku_mapping, dimensions_sql.SKU_MAPPING),
    ("landed_cost_lookup", jobs.landed_cost_lookup, dimensions_sql.LANDED_COST_LOOKUP),
    ("fallback_cost_lookup", jobs.fallback_cost_lookup, dimensions_sql.FALLBACK_COST_LOOKUP),
    ("dimension_issues", jobs.dimension_issues, dimensions_sql.DIMENSION_ISSUES),
    ("product_costs", jobs.product_costs, dimensions_sql.PRODUCT_COSTS),
    ("sku_map_conflicts", jobs.sku_map_conflicts, dimensions_sql.SKU_MAP_CONFLICTS),
    ("sku_alias_groups", jobs.sku_alias_groups, dimensions_sql.SKU_ALIAS_GROUPS),
    ("settlement_control_rows", jobs.settlement_control_rows, ledger_sql.SETTLEMENT_CONTROL_ROWS),
    ("reconcile_settlements", jobs.reconcile_settlements, ledger_sql.RECONCILE_SETTLEMENTS),
    ("posted_date_bounds", jobs.posted_date_bounds, ledger_sql.POSTED_DATE_BOUNDS),
    ("quarantine_bad_lines", jobs.quarantine_bad_lines, ledger_sql.QUARANTINE_BAD_LINES),
    ("deposit_totals", jobs.deposit_totals, ledger_sql.DEPOSIT_TOTALS),
    ("monthly_summary", jobs.monthly_summary, ledger_sql.MONTHLY_SUMMARY),
    ("settlement_summary", jobs.settlement_summary, ledger_sql.SETTLEMENT_SUMMARY),
    ("marketplace_month_totals", jobs.marketplace_month_totals, ledger_sql.MARKETPLACE_MONTH_TOTALS),
    ("fee_breakdown_by_month", jobs.fee_breakdown_by_month, ledger_sql.FEE_BREAKDOWN_BY_MONTH),
    ("withheld_tax_by_month", jobs.withheld_tax_by_month, ledger_sql.WITHHELD_TAX_BY_MONTH),
    ("other_transactions_by_month", jobs.other_transactions_by_month, ledger_sql.OTHER_TRANSACTIONS_BY_MONTH),
    ("component_totals_by_month", jobs.component_totals_by_month, ledger_sql.COMPONENT_TOTALS_BY_MONTH),
    ("repeated_line_report", jobs.repeated_line_report, ledger_sql.REPEATED_LINE_REPORT),
    ("late_posted_lines", jobs.late_posted_lines, ledger_sql.LATE_POSTED_LINES),
    ("file_arrival_lag", jobs.file_arrival_lag, ledger_sql.FILE_ARRIVAL_LAG),
    ("ledger_quality_report", jobs.ledger_quality_report, ledger_sql.LEDGER_QUALITY_REPORT),
    ("late_line_restatement", jobs.late_line_restatement, ledger_sql.LATE_LINE_RESTATEMENT),
    ("cross_marketplace_lines", jobs.cross_marketplace_lines, ledger_sql.CROSS_MARKETPLACE_LINES),
    ("refunds_without_order", jobs.refunds_without_order, ledger_sql.REFUNDS_WITHOUT_ORDER),
    ("order_lifecycle", jobs.order_lifecycle, ledger_sql.ORDER_LIFECYCLE),
    ("daily_principal_series", jobs.daily_principal_series, ledger_sql.DAILY_PRINCIPAL_SERIES),
    ("promotion_spend_by_id", jobs.promotion_spend_by_id, ledger_sql.PROMOTION_SPEND_BY_ID),
    ("running_settlement_balance", jobs.running_settlement_balance, ledger_sql.RUNNING_SETTLEMENT_BALANCE),
    ("unit_price_outliers", jobs.unit_price_outliers, ledger_sql.UNIT_PRICE_OUTLIERS),
    ("us_order_amounts", jobs.us_order_amounts, orders_sql.US_ORDER_AMOUNTS),
    ("ca_order_amounts", jobs.ca_order_amounts, orders_sql.CA_ORDER_AMOUNTS),
    ("refund_amounts", jobs.refund_amounts, orders_sql.REFUND_AMOUNTS),
    ("full_shipping_tax_order_amounts", jobs.full_shipping_tax_order_amounts,
     orders_sql.FULL_SHIPPING_TAX_ORDER_AMOUNTS),
    ("order_quantities", jobs.order_quantities, orders_sql.ORDER_QUANTITIES),
    ("fallback_quantities", jobs.fallback_quantities, orders_sql.FALLBACK_QUANTITIES),
    ("missing_qty_keys", jobs.missing_qty_keys, orders_sql.MISSING_QTY_KEYS),
    ("us_order_details", jobs.us_order_details, orders_sql.US_ORDER_DETAILS),
    ("ca_order_details", jobs.ca_order_details, orders_sql.CA_ORDER_DETAILS),
    ("fallback_double_counts", jobs.fallback_double_counts, orders_sql.FALLBACK_DOUBLE_COUNTS),
    ("flat_rate_tax_estimate", jobs.flat_rate_tax_estimate, orders_sql.FLAT_RATE_TAX_ESTIMATE),
    ("facilitator_tax_check", jobs.facilitator_tax_check, orders_sql.FACILITATOR_TAX_CHECK),
    ("keys_in_several_months", jobs.keys_in_several_months, orders_sql.KEYS_IN_SEVERAL_MONTHS),
    ("order_report_rows", jobs.order_report_rows, orders_sql.ORDER_REPORT_ROWS),
    ("read_tax_report", jobs.read_tax_report, tax_sql.READ_TAX_REPORT),
    ("state_tax_rows", jobs.state_tax_rows, tax_sql.STATE_TAX_ROWS),
    ("order_jurisdictions", jobs.order_jurisdictions, tax_sql.ORDER_JURISDICTIONS),
    ("order_tax_codes", jobs.order_tax_codes, tax_sql.ORDER_TAX_CODES),
    ("conflicting_jurisdictions", jobs.conflicting_jurisdictions, tax_sql.CONFLICTING_JURISDICTIONS),
    ("us_order_import", jobs.us_order_import, imports_sql.US_ORDER_IMPORT),
    ("ca_order_import", jobs.ca_order_import, imports_sql.CA_ORDER_IMPORT),
    ("sku_rollup", jobs.sku_rollup, imports_sql.SKU_ROLLUP),
    ("import_rows_without_cost", jobs.import_rows_without_cost, imports_sql.IMPORT_ROWS_WITHOUT_COST),
    ("gross_margin_by_master_sku", jobs.gross_margin_by_master_sku, imports_sql.GROSS_MARGIN_BY_MASTER_SKU),
    ("top_master_skus_by_month", jobs.top_master_skus_by_month, imports_sql.TOP_MASTER_SKUS_BY_MONTH),
    ("month_over_month_by_master_sku", jobs.month_over_month_by_master_sku,
     imports_sql.MONTH_OVER_MONTH_BY_MASTER_SKU),
    ("unmapped_skus", jobs.unmapped_skus, imports_sql.UNMAPPED_SKUS),
    ("refund_rate_by_master_sku", jobs.refund_rate_by_master_sku, imports_sql.REFUND_RATE_BY_MASTER_SKU),
    ("ca_orders_without_jurisdiction", jobs.ca_orders_without_jurisdiction,
     imports_sql.CA_ORDERS_WITHOUT_JURISDICTION),
    ("ca_tax_by_code", jobs.ca_tax_by_code, imports_sql.CA_TAX_BY_CODE),
    ("shipping_by_tax_code", jobs.shipping_by_tax_code, imports_sql.SHIPPING_BY_TAX_CODE),
    ("tax_report_vs_ledger", jobs.tax_report_vs_ledger, imports_sql.TAX_REPORT_VS_LEDGER),
    ("product_costs_ca", jobs.product_costs_ca, dimensions_sql.PRODUCT_COSTS_CA),
    ("monthly_summary_ca", jobs.monthly_summary_ca, ledger_sql.MONTHLY_SUMMARY_CA),
    ("refund_amounts_ca", jobs.refund_amounts_ca, orders_sql.REFUND_AMOUNTS_CA),
    ("order_report_rows_ca", jobs.order_report_rows_ca, orders_sql.ORDER_REPORT_ROWS_CA),
    ("sku_rollup_ca", jobs.sku_rollup_ca, imports_sql.SKU_ROLLUP_CA),
    ("import_report_rows", jobs.import_report_rows, bookings_sql.IMPORT_REPORT_ROWS),
    ("import_by_settlement", jobs.import_by_settlement, bookings_sql.IMPORT_BY_SETTLEMENT),
    ("import_adjustments", jobs.import_adjustments, bookings_sql.IMPORT_ADJUSTMENTS),
    ("refund_import", jobs.refund_import, bookings_sql.REFUND_IMPORT),
    ("fee_rate_by_master_sku", jobs.fee_rate_by_master_sku, bookings_sql.FEE_RATE_BY_MASTER_SKU),
    ("profit_by_master_sku", jobs.profit_by_master_sku, bookings_sql.PROFIT_BY_MASTER_SKU),
    ("month_close_readiness", jobs.month_close_readiness, bookings_sql.MONTH_CLOSE_READINESS),
    ("refresh_filed_reports", jobs.refresh_filed_reports, filed_sql.REFRESH_FILED_REPORTS),
    ("shared_cost_allocation", jobs.shared_cost_allocation, costing_sql.SHARED_COST_ALLOCATION),
    ("fifo_cost_of_sales", jobs.fifo_cost_of_sales, costing_sql.FIFO_COST_OF_SALES),
    ("consolidated_profit", jobs.consolidated_profit, costing_sql.CONSOLIDATED_PROFIT),
    ("sku_demand_forecast", jobs.sku_demand_forecast, planning_sql.SKU_DEMAND_FORECAST),
    ("skus_bought_together", jobs.skus_bought_together, planning_sql.SKUS_BOUGHT_TOGETHER),
    ("refund_price_reference", jobs.refund_price_reference, timelines_sql.REFUND_PRICE_REFERENCE),
    ("settlement_period_overlaps", jobs.settlement_period_overlaps, timelines_sql.SETTLEMENT_PERIOD_OVERLAPS),
    ("order_overlap_by_month", jobs.order_overlap_by_month, timelines_sql.ORDER_OVERLAP_BY_MONTH),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_matches_sql(job(spark, root), sql, root)
