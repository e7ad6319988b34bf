"""Tables for booking and pricing: refunds, settlements booked one by one,
corrections after month close, profit, fee rates and month-close checks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions.dates import date_in_file_format, month_close, month_of, parse_date
from settlekit.functions.joins import broadcast_if_small, lookup
from settlekit.functions.money import money_sum, ratio_or_null, sum_if, tax_code
from settlekit.functions.text import account_of, component, is_plain_money, money, whole_number
from settlekit.operators.imports import TOTAL_COST, rollup_groups, shipping_totals
from settlekit.operators.ledger import detail_lines, file_lines, quarantine_bad_lines, reconcile_settlements, settlement_control_rows
from settlekit.operators.orders import refund_amounts, transaction_ledger, with_master_sku
from settlekit.profiles import PRINCIPAL, PRODUCT_AMOUNT, Profile, profile as as_profile
from settlekit.session import stored


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def fee_rate_by_master_sku(raw: DataFrame, mapping: DataFrame, prof: Profile | str) -> DataFrame:
    """Per month and master SKU of a profile's orders, product sales, selling
    fees (a charge is positive) and their ratio. Unmapped SKUs form a group."""
    prof = as_profile(prof)
    posted = parse_date("posted_date", prof.date_format)
    fee = F.col("amount_type") == "ItemFees"
    sale = F.col("amount_type").isin(*prof.order_amount_types) & F.col("amount_description").isNotNull()
    lines = transaction_ledger(raw).where((F.col("marketplace_name") == prof.marketplace) & is_plain_money("amount")
                                          & posted.isNotNull() & (fee | sale))
    product = component("amount_description", "amount_type").isin(*PRODUCT_AMOUNT)
    # Summed per ledger SKU first, so that only SKUs meet the mapping.
    by_sku = (lines.groupBy(month_of(posted).alias("month"), "sku")
              .agg(sum_if(product, money("amount")).alias("sales"), sum_if(fee, -money("amount")).alias("fees")))
    return (with_master_sku(by_sku, mapping).groupBy("month", "master_sku")
            .agg(money_sum("sales").alias("sales"), money_sum("fees").alias("fees"))
            .withColumn("fee_rate", ratio_or_null("fees", "sales")))


def refund_import(raw: DataFrame, mapping: DataFrame, prof: Profile | str,
                  jurisdictions: DataFrame | None = None) -> DataFrame:
    """Refunds rolled up for credit notes, signs as posted: one product row per
    month, master SKU and tax code, and one shipping row per month and tax
    code whose refunded shipping is not 0. Refunds without a shipment count."""
    refunds = with_master_sku(refund_amounts(raw, prof, keep_missing_shipment=True), mapping)
    code = F.lit("")
    if as_profile(prof).by_tax_code and jurisdictions is not None:
        refunds = refunds.join(jurisdictions.select("order_id", "jurisdiction"), "order_id", "left")
        code = tax_code("jurisdiction")
    groups = stored(rollup_groups(refunds.withColumn("tax_code", code).withColumn("qty", F.lit(0)), True), "refund-groups")
    products = groups.where(F.col("master_sku").isNotNull()).select(
        "month", "master_sku", "tax_code", F.lit(False).alias("is_shipping"), "lines", "total_amount")
    return products.unionByName(shipping_totals(groups, True).select(
        "month", F.lit("Shipping").alias("master_sku"), "tax_code", F.lit(True).alias("is_shipping"), "lines",
        F.col("total_shipping").alias("total_amount")))


def with_settlement(details: DataFrame, raw: DataFrame) -> DataFrame:
    """Order details with the settlement of their file, the smallest if the
    file carries several."""
    files = raw.groupBy("source_file").agg(F.min("settlement_id").alias("settlement_id"))
    return lookup(details, stored(files, "file-settlements"), "source_file")


def import_adjustments(details: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Import rows whose units or amount changed after their month closed:
    what was filed from the files that had arrived by then, what the import
    says now, and the difference to book. Files that no log names are late."""
    firsts = stored(arrivals.groupBy("source_file").agg(F.min("received_at").alias("arrived")), "first-arrivals")
    on_time = F.coalesce(F.col("arrived") < month_close("month"), F.lit(False))
    groups = stored(rollup_groups(lookup(details, firsts, "source_file").withColumn("on_time", on_time), True, ("on_time",)),
                    "adjustment-groups")
    filed = F.col("on_time")
    units = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("total_qty"))), F.lit(0)).cast("bigint")
    products = (groups.where(F.col("master_sku").isNotNull()).groupBy("month", "master_sku", "tax_code")
                .agg(units(filed).alias("filed_qty"), sum_if(filed, "total_amount").alias("filed_amount"),
                     units(F.lit(True)).alias("current_qty"), money_sum("total_amount").alias("current_amount"))
                .withColumn("is_shipping", F.lit(False)))
    # A shipping row has one unit, and exists only if its amount is not 0.
    shipping = (groups.groupBy("month", "tax_code")
                .agg(sum_if(filed, "total_shipping").alias("filed_amount"), money_sum("total_shipping").alias("current_amount"))
                .withColumns({"master_sku": F.lit("Shipping"), "is_shipping": F.lit(True),
                              "filed_qty": (F.col("filed_amount") != 0).cast("bigint"),
                              "current_qty": (F.col("current_amount") != 0).cast("bigint")}))
    return (products.unionByName(shipping)
            .where((F.col("filed_qty") != F.col("current_qty")) | (F.col("filed_amount") != F.col("current_amount")))
            .select("month", "master_sku", "tax_code", "is_shipping", "filed_qty", "filed_amount", "current_qty", "current_amount",
                    (F.col("current_qty") - F.col("filed_qty")).alias("qty_change"),
                    (F.col("current_amount") - F.col("filed_amount")).cast("decimal(18,2)").alias("amount_change")))


def profit_by_master_sku(raw: DataFrame, mapping: DataFrame, costs: DataFrame, cost_rate: str = "1") -> DataFrame:
    """Per account, month and master SKU, all settled money as sales, fees,
    refunds and other, less product cost. ``costs`` has account, master_sku
    and product_cost; ``cost_rate`` converts it to the ledger's currency. Money
    without a mapped SKU forms a group, so the rows add up to the ledger."""
    kind, value = F.col("transaction_type"), F.col("value")
    fee = F.coalesce(F.col("amount_type") == "ItemFees", F.lit(False))
    parts = {"sales": (kind == "Order") & ~fee, "fees": (kind == "Order") & fee, "refunds": kind == "Refund",
             "other": ~kind.isin("Order", "Refund")}
    sold = (kind == "Order") & (component("amount_description", "amount_type") == PRINCIPAL)
    lines = file_lines(raw, keep=("sku", "transaction_type", "amount_type", "amount_description", "quantity_purchased"))
    by_sku = (lines.withColumn("account", account_of("source_file")).where(F.col("account").isNotNull())
              .groupBy("account", "month", "sku")
              .agg(*[sum_if(cond, value).alias(name) for name, cond in parts.items()],
                   F.sum(F.when(sold, whole_number("quantity_purchased"))).alias("units")))
    totals = (with_master_sku(by_sku, mapping).groupBy("account", "month", "master_sku")
              .agg(*[money_sum(name).alias(name) for name in parts],
                   F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units")))
    net = sum((F.col(name) for name in parts), F.lit(0)).cast("decimal(18,2)")
    unit_cost = F.col("product_cost") * F.lit(Decimal(cost_rate))
    cost = F.when(F.col("units") == 0, F.lit(0)).otherwise(unit_cost * F.col("units").cast("decimal(12,0)")).cast(TOTAL_COST)
    return (lookup(totals, costs.select("account", "master_sku", "product_cost"), ["account", "master_sku"])
            .select("account", "month", "master_sku", *parts, net.alias("net_proceeds"), "units", cost.alias("cost"))
            .withColumn("profit", (F.col("net_proceeds") - F.col("cost")).cast(TOTAL_COST)))


def covered_days(raw: DataFrame) -> DataFrame:
    """Per account and month, the days that lie in a settlement period."""
    start, end = F.to_date("start_time"), F.to_date("end_time")
    days = (settlement_control_rows(raw).where(start <= end)
            .select(account_of("source_file").alias("account"), F.explode(F.sequence(start, end)).alias("day")))
    return days.groupBy("account", month_of("day").alias("month")).agg(F.count_distinct("day").alias("covered"))


def detail_gaps(details: DataFrame, costs: DataFrame) -> DataFrame:
    """Per month, order lines without a master SKU or tax code, and master
    SKUs whose cost no sheet has. ``costs`` has master_sku and source."""
    groups = lookup(rollup_groups(details), costs.select("master_sku", "source"), "master_sku")
    untaxed = F.col("tax_code") == "" if "tax_code" in details.columns else F.lit(False)
    lines = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("lines"))), F.lit(0))
    return groups.groupBy("month").agg(
        lines(F.col("master_sku").isNull()).alias("unmapped_lines"),
        F.count_distinct(F.when(F.col("source") == "none", F.col("master_sku"))).alias("uncosted_skus"),
        lines(untaxed).alias("untaxed_lines"))


def month_close_readiness(raw: DataFrame, gaps: DataFrame) -> DataFrame:
    """Per account and month, what would make the import wrong or incomplete,
    and whether the month can be booked. ``gaps`` is ``detail_gaps`` of each
    account with its name in ``account``."""
    posted = date_in_file_format("posted_date", "source_file")
    lines = detail_lines(raw, posted.isNotNull(), ["source_file", "line_no", "settlement_id", "posted_date"])
    met = lines.select(account_of("source_file").alias("account"), month_of(posted).alias("month"), "settlement_id").distinct()
    bad = quarantine_bad_lines(raw).groupBy("settlement_id").agg(F.count(F.lit(1)).alias("bad"))
    states = reconcile_settlements(raw).select("settlement_id", "is_balanced").join(bad, "settlement_id", "left")
    known = F.col("settlement_id").isNotNull()
    months = (met.join(broadcast_if_small(stored(states, "settlement-states")), "settlement_id", "left")
              .groupBy("account", "month")
              .agg(F.count("settlement_id").alias("settlements"),
                   count_if(known & ~F.coalesce("is_balanced", F.lit(False))).alias("unbalanced"),
                   F.coalesce(F.sum("bad"), F.lit(0)).alias("bad_lines")))
    days = F.dayofmonth(F.last_day(F.to_date("month", "yyyyMM")))
    found = (months.join(covered_days(raw), ["account", "month"], "left").join(gaps, ["account", "month"], "left")
             .withColumn("uncovered_days", days - F.coalesce("covered", F.lit(0))))
    checks = ["unbalanced", "bad_lines", "uncovered_days", "unmapped_lines", "uncosted_skus", "untaxed_lines"]
    found = found.select("account", "month", "settlements", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in checks])
    return found.withColumn("is_ready", F.greatest(*checks) == 0)
