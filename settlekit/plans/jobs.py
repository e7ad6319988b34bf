"""Runnable jobs: each takes a session and the folder holding the input
tables (``settlement_lines.parquet``, ``sku_map.parquet``, ...) and returns
the job's result as a lazy ``DataFrame`` with the report's columns.

Jobs that have a profile parameter run the US profile with no date range
unless their name says otherwise; the ``*_for`` builders take any profile
and range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.operators import (
    aliases, analytics, bookings, costing, dimensions, imports, ingest, ledger, ordering, orders, planning, quality, redelivery,
    summaries, tax, timelines,
)
from settlekit.plans import filed, reports
from settlekit.profiles import ALL_DATES, DateRange, profile as as_profile
from settlekit.session import run_folder, stored
from settlekit.sources.writers import write_table
from settlekit.sources.tables import Tables, open_tables

# ---------------------------------------------------------------- builders


def mapping_of(t: Tables) -> DataFrame:
    return dimensions.sku_mapping(t.sku_map)


def jurisdictions_of(t: Tables) -> DataFrame:
    return tax.order_jurisdictions(t.tax_report)


def details_for(t: Tables, prof="US", rng: DateRange = ALL_DATES) -> DataFrame:
    prof = as_profile(prof)
    juris = jurisdictions_of(t) if prof.by_tax_code else None
    return orders.order_details(t.settlement_lines, mapping_of(t), prof, rng, juris)


def costs_for(t: Tables, prof="US") -> DataFrame:
    return dimensions.product_costs(mapping_of(t), dimensions.cost_lookup(t.landed_costs),
                                    dimensions.cost_lookup(t.fallback_costs), prof)


def import_for(t: Tables, prof="US", rng: DateRange = ALL_DATES) -> DataFrame:
    return imports.order_import(details_for(t, prof, rng), costs_for(t, prof), prof)


def amounts_for(t: Tables, prof="US", rng: DateRange = ALL_DATES) -> DataFrame:
    return orders.order_amounts(t.settlement_lines, prof, rng)


# ---------------------------------------------------------------- dimensions


def sku_mapping(spark: SparkSession, root: str) -> DataFrame:
    return mapping_of(open_tables(spark, root))


def landed_cost_lookup(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.cost_lookup(open_tables(spark, root).landed_costs)


def fallback_cost_lookup(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.cost_lookup(open_tables(spark, root).fallback_costs)


def dimension_issues(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return dimensions.dimension_issues(t.sku_map, t.landed_costs, t.fallback_costs)


def product_costs(spark: SparkSession, root: str) -> DataFrame:
    return costs_for(open_tables(spark, root), "US")


def product_costs_ca(spark: SparkSession, root: str) -> DataFrame:
    return costs_for(open_tables(spark, root), "CA")


def sku_map_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.sku_map_conflicts(open_tables(spark, root).sku_map)


def sku_alias_groups(spark: SparkSession, root: str) -> DataFrame:
    return aliases.sku_alias_groups(open_tables(spark, root).sku_map)


def master_sku_suggestion(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    det = details_for(t, "US").unionByName(details_for(t, "CA").drop("tax_location", "tax_code"))
    return aliases.master_sku_suggestion(det, mapping_of(t), t.sku_map)


# ---------------------------------------------------------------- ledger


def settlement_control_rows(spark: SparkSession, root: str) -> DataFrame:
    return ledger.settlement_control_rows(open_tables(spark, root).settlement_lines)


def reconcile_settlements(spark: SparkSession, root: str) -> DataFrame:
    return ledger.reconcile_settlements(open_tables(spark, root).settlement_lines)


def posted_date_bounds(spark: SparkSession, root: str) -> DataFrame:
    return ledger.posted_date_bounds(open_tables(spark, root).settlement_lines)


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    return ledger.quarantine_bad_lines(open_tables(spark, root).settlement_lines)


def deposit_totals(spark: SparkSession, root: str) -> DataFrame:
    return ledger.deposit_totals(open_tables(spark, root).settlement_lines)


def repeated_line_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_line_report(open_tables(spark, root).settlement_lines)


def late_posted_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_posted_lines(open_tables(spark, root).settlement_lines)


def file_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return quality.file_arrival_lag(t.settlement_lines, t.file_arrivals)


def ledger_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.ledger_quality_report(open_tables(spark, root).settlement_lines)


def late_line_restatement(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return quality.late_line_restatement(t.settlement_lines, t.file_arrivals)


def cross_marketplace_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.cross_marketplace_lines(open_tables(spark, root).settlement_lines)


def refunds_without_order(spark: SparkSession, root: str) -> DataFrame:
    return quality.refunds_without_order(open_tables(spark, root).settlement_lines)


def order_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_lifecycle(open_tables(spark, root).settlement_lines)


# ---------------------------------------------------------------- summaries


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.monthly_summary(open_tables(spark, root).settlement_lines, "US")


def monthly_summary_ca(spark: SparkSession, root: str) -> DataFrame:
    return summaries.monthly_summary(open_tables(spark, root).settlement_lines, "CA")


def monthly_summary_wide(spark: SparkSession, root: str) -> DataFrame:
    return summaries.monthly_summary_wide(monthly_summary(spark, root))


def settlement_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.settlement_summary(open_tables(spark, root).settlement_lines)


def marketplace_month_totals(spark: SparkSession, root: str) -> DataFrame:
    return summaries.marketplace_month_totals(open_tables(spark, root).settlement_lines, "US")


def fee_breakdown_by_month(spark: SparkSession, root: str) -> DataFrame:
    return summaries.fee_breakdown_by_month(open_tables(spark, root).settlement_lines, "US")


def withheld_tax_by_month(spark: SparkSession, root: str) -> DataFrame:
    return summaries.withheld_tax_by_month(open_tables(spark, root).settlement_lines, "US")


def other_transactions_by_month(spark: SparkSession, root: str) -> DataFrame:
    return summaries.other_transactions_by_month(open_tables(spark, root).settlement_lines, "US")


def component_totals_by_month(spark: SparkSession, root: str) -> DataFrame:
    return summaries.component_totals_by_month(open_tables(spark, root).settlement_lines, "US")


# ---------------------------------------------------------------- orders


def us_order_amounts(spark: SparkSession, root: str) -> DataFrame:
    return amounts_for(open_tables(spark, root), "US")


def ca_order_amounts(spark: SparkSession, root: str) -> DataFrame:
    return amounts_for(open_tables(spark, root), "CA")


def refund_amounts(spark: SparkSession, root: str) -> DataFrame:
    return orders.refund_amounts(open_tables(spark, root).settlement_lines, "US")


def refund_amounts_ca(spark: SparkSession, root: str) -> DataFrame:
    return orders.refund_amounts(open_tables(spark, root).settlement_lines, "CA")


def order_quantities(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_quantities(open_tables(spark, root).settlement_lines, "US")


def fallback_quantities(spark: SparkSession, root: str) -> DataFrame:
    return orders.fallback_quantities(open_tables(spark, root).settlement_lines)


def missing_qty_keys(spark: SparkSession, root: str) -> DataFrame:
    return orders.missing_qty_keys(open_tables(spark, root).settlement_lines, "US")


def written_by_month(df: DataFrame, name: str) -> DataFrame:
    """The report written to a new folder, one part per month, and read back."""
    path = write_table(df, run_folder(df.sparkSession, name))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def us_order_details(spark: SparkSession, root: str) -> DataFrame:
    return written_by_month(details_for(open_tables(spark, root), "US"), "us-order-details")


def ca_order_details(spark: SparkSession, root: str) -> DataFrame:
    return written_by_month(details_for(open_tables(spark, root), "CA"), "ca-order-details")


def full_shipping_tax_order_amounts(spark: SparkSession, root: str) -> DataFrame:
    return orders.full_shipping_tax_order_amounts(open_tables(spark, root).settlement_lines)


def flat_rate_tax_estimate(spark: SparkSession, root: str) -> DataFrame:
    return orders.flat_rate_tax_estimate(open_tables(spark, root).settlement_lines)


def facilitator_tax_check(spark: SparkSession, root: str) -> DataFrame:
    return orders.facilitator_tax_check(open_tables(spark, root).settlement_lines)


def keys_in_several_months(spark: SparkSession, root: str) -> DataFrame:
    return orders.keys_in_several_months(open_tables(spark, root).settlement_lines, "US")


def fallback_double_counts(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return orders.fallback_double_counts(t.settlement_lines, mapping_of(t))


def order_report_rows(spark: SparkSession, root: str, prof="US") -> DataFrame:
    """Order detail keys numbered in report order: month, then shipment id
    as text, then order id, SKU and file, all by code point."""
    det = details_for(open_tables(spark, root), prof)
    order = ["month", "shipment_id", "order_id", "sku", "source_file"]
    keyed = det.select("source_file", "month", "order_id", "shipment_id", "sku")
    return ordering.number_rows(keyed, order).select(
        "position", "source_file", "month", "order_id", "shipment_id", "sku")


def order_report_rows_ca(spark: SparkSession, root: str) -> DataFrame:
    return order_report_rows(spark, root, "CA")


# ---------------------------------------------------------------- imports


def us_order_import(spark: SparkSession, root: str) -> DataFrame:
    return written_by_month(import_for(open_tables(spark, root), "US"), "us-order-import")


def ca_order_import(spark: SparkSession, root: str) -> DataFrame:
    return written_by_month(import_for(open_tables(spark, root), "CA"), "ca-order-import")


def for_both(build, name: str = "profile") -> DataFrame:
    """The rows of ``build(profile)`` for both accounts, whose name comes
    first; a missing tax code is blank."""
    us, ca = (build(p).withColumn(name, F.lit(p)) for p in ("US", "CA"))
    if "tax_code" in ca.columns and "tax_code" not in us.columns:
        us = us.withColumn("tax_code", F.lit(""))
    rows = us.unionByName(ca)
    return rows.select(name, *[c for c in rows.columns if c != name])


CODED_IMPORT = ["month", "master_sku", "tax_code", "is_shipping", "total_qty", "total_amount", "product_rate",
                "product_cost", "total_cost"]


def import_report_rows(spark: SparkSession, root: str) -> DataFrame:
    """The import of both accounts in report order, shipping rows last in
    each month."""
    t = open_tables(spark, root)
    return for_both(lambda p: imports.order_import_rows(import_for(t, p))).select("profile", "position", *CODED_IMPORT)


def import_by_settlement(spark: SparkSession, root: str) -> DataFrame:
    """The import of both accounts per settlement, to book each deposit."""
    t = open_tables(spark, root)
    return for_both(lambda p: imports.order_import(
        bookings.with_settlement(details_for(t, p), t.settlement_lines), costs_for(t, p), p, ("settlement_id",))).select(
            "profile", "settlement_id", *CODED_IMPORT)


def import_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """What to correct in filed imports for files that came after month close."""
    t = open_tables(spark, root)
    return for_both(lambda p: bookings.import_adjustments(details_for(t, p), t.file_arrivals))


def refund_import(spark: SparkSession, root: str) -> DataFrame:
    """Refunds of both accounts rolled up for credit notes."""
    t = open_tables(spark, root)
    return for_both(lambda p: bookings.refund_import(t.settlement_lines, mapping_of(t), p, jurisdictions_of(t)))


def fee_rate_by_master_sku(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return for_both(lambda p: bookings.fee_rate_by_master_sku(t.settlement_lines, mapping_of(t), p))


def profit_by_master_sku(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    costs = for_both(lambda p: costs_for(t, p), "account")
    return bookings.profit_by_master_sku(t.settlement_lines, mapping_of(t), costs)


def month_close_readiness(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    gaps = for_both(lambda p: bookings.detail_gaps(details_for(t, p), costs_for(t, p)), "account")
    return bookings.month_close_readiness(t.settlement_lines, gaps)


def sku_rollup(spark: SparkSession, root: str) -> DataFrame:
    return imports.sku_rollup(details_for(open_tables(spark, root), "US"))


def sku_rollup_ca(spark: SparkSession, root: str) -> DataFrame:
    return imports.sku_rollup(details_for(open_tables(spark, root), "CA"))


def import_rows_without_cost(spark: SparkSession, root: str) -> DataFrame:
    return imports.import_rows_without_cost(import_for(open_tables(spark, root), "US"))


def gross_margin_by_master_sku(spark: SparkSession, root: str) -> DataFrame:
    return imports.gross_margin_by_master_sku(import_for(open_tables(spark, root), "US"))


def top_master_skus_by_month(spark: SparkSession, root: str) -> DataFrame:
    return imports.top_master_skus_by_month(import_for(open_tables(spark, root), "US"))


def month_over_month_by_master_sku(spark: SparkSession, root: str) -> DataFrame:
    return imports.month_over_month_by_master_sku(import_for(open_tables(spark, root), "US"))


def refund_rate_by_master_sku(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return imports.refund_rate_by_master_sku(amounts_for(t, "US"),
                                             orders.refund_amounts(t.settlement_lines, "US"), mapping_of(t))


def unmapped_skus(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return imports.unmapped_skus(details_for(t, "US"), mapping_of(t))


def shipping_by_tax_code(spark: SparkSession, root: str) -> DataFrame:
    return imports.shipping_by_tax_code(details_for(open_tables(spark, root), "CA"))


def shared_cost_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Storage, advertising and subscription fees of both accounts, spread over
    the master SKUs by sales."""
    t = open_tables(spark, root)
    return for_both(lambda p: costing.shared_cost_allocation(t.settlement_lines, amounts_for(t, p), mapping_of(t), p))


def fifo_cost_of_sales(spark: SparkSession, root: str) -> DataFrame:
    """What the units sold each month had cost in US dollars."""
    t = open_tables(spark, root)
    return costing.fifo_cost_of_sales(costing.settled_by_day(t.settlement_lines, mapping_of(t)),
                                      costing.priced_lots(t.table("purchase_lots"), t.table("exchange_rates")))


def consolidated_profit(spark: SparkSession, root: str) -> DataFrame:
    """The profit of both accounts together in US dollars."""
    t = open_tables(spark, root)
    rates = t.table("exchange_rates")
    settled = stored(costing.settled_by_day(t.settlement_lines, mapping_of(t)), "settled-by-day")
    costs = stored(costing.fifo_cost_of_sales(settled, costing.priced_lots(t.table("purchase_lots"), rates)), "fifo-costs")
    return costing.consolidated_profit(settled, costs, rates)


def sku_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units that each master SKU may sell next month, per account."""
    t = open_tables(spark, root)
    return for_both(lambda p: planning.sku_demand_forecast(details_for(t, p))).select(
        "profile", "master_sku", "month", "months", "forecast_units")


def skus_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Master SKUs that often share an order, over both accounts."""
    t = open_tables(spark, root)
    sales = for_both(lambda p: amounts_for(t, p)).select("order_id", "sku")
    return planning.skus_bought_together(sales, mapping_of(t))


# ---------------------------------------------------------------- timelines


def refund_price_reference(spark: SparkSession, root: str) -> DataFrame:
    return timelines.refund_price_reference(open_tables(spark, root).settlement_lines)


def settlement_period_overlaps(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return timelines.settlement_period_overlaps(t.settlement_lines, t.table("late_settlement_lines"))


def order_overlap_by_month(spark: SparkSession, root: str) -> DataFrame:
    return timelines.order_overlap_by_month(open_tables(spark, root).settlement_lines)


# ---------------------------------------------------------------- tax report


def read_tax_report(spark: SparkSession, root: str) -> DataFrame:
    return tax.read_tax_report(open_tables(spark, root).tax_report).select(
        "row_no", "order_id", "jurisdiction_level", "jurisdiction_name", "tax_type", "tax_amount")


def state_tax_rows(spark: SparkSession, root: str) -> DataFrame:
    return tax.state_tax_rows(open_tables(spark, root).tax_report).select(
        "row_no", "order_id", "jurisdiction_level", "jurisdiction_name", "marketplace_id",
        "transaction_type", "tax_calculation_date", "ship_to_postal_code", "taxable_amount",
        "tax_amount", "tax_rate", "tax_type")


def order_jurisdictions(spark: SparkSession, root: str) -> DataFrame:
    return jurisdictions_of(open_tables(spark, root))


def order_tax_codes(spark: SparkSession, root: str) -> DataFrame:
    return tax.order_tax_codes(open_tables(spark, root).tax_report)


def ca_orders_without_jurisdiction(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return tax.ca_orders_without_jurisdiction(details_for(t, "CA"), jurisdictions_of(t))


def conflicting_jurisdictions(spark: SparkSession, root: str) -> DataFrame:
    return tax.conflicting_jurisdictions(open_tables(spark, root).tax_report)


def ca_tax_by_code(spark: SparkSession, root: str) -> DataFrame:
    return tax.ca_tax_by_code(details_for(open_tables(spark, root), "CA"))


def tax_report_vs_ledger(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return tax.tax_report_vs_ledger(t.tax_report, amounts_for(t, "CA"))


# ---------------------------------------------------------------- analytics


def daily_principal_series(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_principal_series(open_tables(spark, root).settlement_lines)


def promotion_spend_by_id(spark: SparkSession, root: str) -> DataFrame:
    return analytics.promotion_spend_by_id(open_tables(spark, root).settlement_lines)


def running_settlement_balance(spark: SparkSession, root: str) -> DataFrame:
    return analytics.running_settlement_balance(open_tables(spark, root).settlement_lines)


def unit_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.unit_price_outliers(open_tables(spark, root).settlement_lines)


def approx_distinct_orders_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_orders_by_month(open_tables(spark, root).settlement_lines)


def approx_unit_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_unit_price_quantiles(open_tables(spark, root).settlement_lines)


def heavy_hitter_skus(spark: SparkSession, root: str) -> DataFrame:
    return analytics.heavy_hitter_skus(open_tables(spark, root).settlement_lines)


# ---------------------------------------------------------------- written tables


def ingest_settlement_files(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every settlement line into a typed ledger (with its control and
    quarantine tables) in a new run folder and return the ledger."""
    paths = ingest.ingest(open_tables(spark, root).settlement_lines, run_folder(spark, "ingest"))
    return ingest.read_ledger(spark, paths["ledger"])


def merge_redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Apply the file arrivals to a new line-keyed ledger and return it."""
    t = open_tables(spark, root)
    paths = redelivery.merge_arrivals(spark, t.settlement_lines, t.file_arrivals,
                                      run_folder(spark, "merge"))
    return redelivery.read_merged(spark, paths["ledger"])


def default_range(t: Tables, prof) -> DateRange:
    """The account's earliest to latest valid posted date."""
    prof = as_profile(prof)
    bounds = ledger.posted_date_bounds(t.settlement_lines).filter(F.col("account") == prof.name).collect()
    if not bounds:
        return ALL_DATES
    return DateRange(bounds[0]["first_date"], bounds[0]["last_date"])


def build_reports_for(spark: SparkSession, root: str, prof, rng: DateRange | None = None) -> DataFrame:
    """Build and write every report of a profile for a date range (by
    default the account's posted-date bounds); returns the rows written per
    report and month."""
    t = open_tables(spark, root)
    rng = default_range(t, prof) if rng is None else rng
    paths = reports.write(reports.build_reports(t, prof, rng), run_folder(spark, f"reports-{as_profile(prof).name}"))
    return reports.report_index(spark, paths)


def refresh_filed_reports(spark: SparkSession, root: str) -> DataFrame:
    """File the reports of both accounts, then bring them up to date with the
    later delivery, rewriting only the months that it changes."""
    t = open_tables(spark, root)
    now, folder = filed.with_delivery(t, t.table("late_settlement_lines")), run_folder(spark, "filed-reports")

    def refreshed(prof: str) -> DataFrame:
        filed.file_reports(t, prof, f"{folder}/{prof}")
        return filed.refresh_reports(now, prof, f"{folder}/{prof}")

    return for_both(refreshed)


def build_reports_us(spark: SparkSession, root: str) -> DataFrame:
    return build_reports_for(spark, root, "US")


def build_reports_ca(spark: SparkSession, root: str) -> DataFrame:
    return build_reports_for(spark, root, "CA")

