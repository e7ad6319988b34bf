"""Monthly and per-settlement money summaries of the ledger.

All summaries aggregate with Spark's partial (map-side) hash aggregation,
so a hot key is reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.functions.money import money_sum
from settlekit.functions.text import component, money
from settlekit.operators.ledger import detail_lines, profile_lines
from settlekit.profiles import ALL_DATES, DateRange, Profile
from settlekit.session import stored

GRAND_TOTAL = "Grand Total"


def summary_cells(raw: DataFrame, prof: Profile | str = "US", rng: DateRange = ALL_DATES,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """Amount per month, amount type and transaction type (the summary's
    cells, without margins), optionally also split by ``by`` columns."""
    lines = profile_lines(raw, prof, rng, where=F.col("amount_type").isNotNull(),
                          keep=(*by, "amount_type", "transaction_type"))
    return (lines.groupBy(*by, "month", "amount_type", "transaction_type")
            .agg(money_sum("value").alias("amount")))


def with_margins(cells: DataFrame) -> DataFrame:
    """Cells plus their margins: ``'Grand Total'`` over amount types, over
    transaction types and over both, per month. One grouping-sets
    aggregate, so one exchange."""
    sets = [["month", "amount_type", "transaction_type"], ["month", "amount_type"],
            ["month", "transaction_type"], ["month"]]
    agg = (cells.groupingSets(sets, "month", "amount_type", "transaction_type")
           .agg(money_sum("amount").alias("amount"),
                F.grouping("amount_type").alias("g_a"), F.grouping("transaction_type").alias("g_t")))
    return agg.select(
        "month",
        F.when(F.col("g_a") == 1, F.lit(GRAND_TOTAL)).otherwise(F.col("amount_type")).alias("amount_type"),
        F.when(F.col("g_t") == 1, F.lit(GRAND_TOTAL)).otherwise(F.col("transaction_type")).alias("transaction_type"),
        "amount")


def monthly_summary(raw: DataFrame, prof: Profile | str = "US", rng: DateRange = ALL_DATES) -> DataFrame:
    """Per month, amount by amount type × transaction type, with margins,
    over all marketplaces."""
    return with_margins(summary_cells(raw, prof, rng))


def monthly_summary_wide(summary: DataFrame) -> DataFrame:
    """The summary as a sheet: per month and amount type, one column per
    transaction type (0 where absent) and a final ``Grand Total`` column.

    Pivoting runs over the small long summary; the distinct transaction
    types (a short open list) become the columns."""
    summary = stored(summary, "summary")
    types = sorted(r[0] for r in summary.filter(F.col("transaction_type") != GRAND_TOTAL)
                   .select("transaction_type").distinct().collect())
    wide = summary.groupBy("month", "amount_type").pivot("transaction_type", types + [GRAND_TOTAL]).agg(
        F.first("amount"))
    cols = [F.coalesce(F.col(f"`{t}`"), F.lit(0)).cast("decimal(18,2)").alias(t) for t in types + [GRAND_TOTAL]]
    order = F.when(F.col("amount_type") == GRAND_TOTAL, 1).otherwise(0)
    return wide.select("month", "amount_type", *cols).orderBy("month", order, "amount_type")


def settlement_summary(raw: DataFrame) -> DataFrame:
    """Per settlement, amount and line count by transaction and amount type."""
    cols = ["source_file", "line_no", "settlement_id", "transaction_type", "amount_type", "amount"]
    lines = detail_lines(raw, cols=cols).select("settlement_id", "transaction_type", "amount_type",
                                     money("amount").alias("value")).filter(F.col("value").isNotNull())
    return (lines.groupBy("settlement_id", "transaction_type", "amount_type")
            .agg(money_sum("value").alias("amount"), F.count(F.lit(1)).alias("lines")))


def marketplace_month_totals(raw: DataFrame, prof: Profile | str = "US",
                             rng: DateRange = ALL_DATES) -> DataFrame:
    """Per month and marketplace: total amount, distinct orders, lines."""
    lines = profile_lines(raw, prof, rng, keep=("marketplace_name", "transaction_type", "order_id"))
    order_id = F.when(F.col("transaction_type") == "Order", F.col("order_id"))
    return (lines.groupBy("month", "marketplace_name")
            .agg(money_sum("value").alias("amount"), F.countDistinct(order_id).alias("orders"),
                 F.count(F.lit(1)).alias("lines")))


def _by_description(raw: DataFrame, prof, rng, amount_type: str, measure: str) -> DataFrame:
    lines = profile_lines(raw, prof, rng, where=F.col("amount_type") == amount_type,
                          keep=("marketplace_name", "amount_description", "transaction_type"))
    return (lines.groupBy("month", "marketplace_name", "amount_description", "transaction_type")
            .agg(money_sum("value").alias(measure), F.count(F.lit(1)).alias("lines")))


def fee_breakdown_by_month(raw: DataFrame, prof: Profile | str = "US", rng: DateRange = ALL_DATES) -> DataFrame:
    """Per month and marketplace, selling fees (``ItemFees``) by description."""
    return _by_description(raw, prof, rng, "ItemFees", "fees")


def withheld_tax_by_month(raw: DataFrame, prof: Profile | str = "US", rng: DateRange = ALL_DATES) -> DataFrame:
    """Per month and marketplace, facilitator-withheld tax by description."""
    return _by_description(raw, prof, rng, "ItemWithheldTax", "withheld")


def other_transactions_by_month(raw: DataFrame, prof: Profile | str = "US",
                                rng: DateRange = ALL_DATES) -> DataFrame:
    """Per month, money of transactions other than orders and refunds."""
    lines = profile_lines(raw, prof, rng, where=~F.col("transaction_type").isin("Order", "Refund"),
                          keep=("transaction_type", "amount_type", "amount_description"))
    return (lines.groupBy("month", "transaction_type", "amount_type", "amount_description")
            .agg(money_sum("value").alias("amount"), F.count(F.lit(1)).alias("lines")))


def component_totals_by_month(raw: DataFrame, prof: Profile | str = "US",
                              rng: DateRange = ALL_DATES) -> DataFrame:
    """Per month, marketplace and transaction type, totals per money component."""
    where = (F.col("transaction_type").isin("Order", "Refund") & F.col("amount_type").isNotNull()
             & F.col("amount_description").isNotNull())
    keep = ("marketplace_name", "transaction_type", "amount_type", "amount_description")
    lines = profile_lines(raw, prof, rng, where=where, keep=keep).withColumn(
        "component", component("amount_description", "amount_type"))
    return (lines.groupBy("month", "marketplace_name", "transaction_type", "component")
            .agg(money_sum("value").alias("amount"), F.count(F.lit(1)).alias("lines")))
