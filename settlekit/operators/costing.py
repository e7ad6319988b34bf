"""What sales cost: purchases first in, first out, currencies, and fees that
belong to no single product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from settlekit.functions.joins import lookup
from settlekit.functions.money import money_sum
from settlekit.functions.text import COST, MONEY, account_of, component, decimal_or_null, strip, whole_number
from settlekit.operators.ledger import file_lines
from settlekit.operators.orders import with_master_sku
from settlekit.operators.summaries import other_transactions_by_month
from settlekit.profiles import PRINCIPAL, Profile
from settlekit.session import stored

DOLLARS = "decimal(38,8)"
UNIT_DOLLARS = "decimal(24,8)"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date(c: str) -> Column:
    return F.when(F.col(c).rlike(ISO_DATE), F.col(c).try_cast("date"))


def is_shipping_sku(c: str = "master_sku") -> Column:
    return F.coalesce(F.lower(c) == "shipping", F.lit(False))


def shared_fee(amount_type: str = "amount_type", description: str = "amount_description") -> Column:
    """Which shared fee a line of other transactions belongs to, if any."""
    text = F.col(description)
    return (F.when(F.col(amount_type) == "Cost of Advertising", "advertising").when(text.startswith("Storage Fee"), "storage")
            .when(text.startswith("Subscription Fee"), "subscription"))


def shared_cost_allocation(raw: DataFrame, amounts: DataFrame, mapping: DataFrame, prof: Profile | str) -> DataFrame:
    """Spread each month's storage, advertising and subscription fees over the
    master SKUs that sold, in proportion to their sales. ``amounts`` are the
    profile's order amounts.

    Every share is cut to whole cents and the cents left over go one each to the
    shares that lost most, so that they add up to the fee exactly. In a month
    without sales, money without a master SKU bears all."""
    fees = (other_transactions_by_month(raw, prof).withColumn("fee", shared_fee()).where(F.col("fee").isNotNull())
            .groupBy("month", "fee").agg(money_sum("amount").alias("total")))
    by_sku = amounts.groupBy("month", "sku").agg(money_sum("product_amount").alias("sales"))
    sales = stored(with_master_sku(by_sku, mapping).groupBy("month", "master_sku").agg(money_sum("sales").alias("sales"))
                   .where("sales > 0"), "sales-by-sku")
    met = fees.join(sales, "month", "left").withColumn("sales", F.coalesce("sales", F.lit(0)).cast(MONEY))
    cents = lambda c: (F.col(c) * 100).cast("decimal(18,0)")
    month = Window.partitionBy("month", "fee")
    weighed = (met.withColumn("weight", F.when(F.col("sales") > 0, cents("sales")).otherwise(1).cast("decimal(18,0)"))
               .withColumn("all", F.sum("weight").over(month).cast("decimal(18,0)"))
               .withColumn("due", F.abs(cents("total")))
               .withColumn("whole", F.expr("(due * weight) div all"))
               .withColumn("lost", F.expr("(due * weight) % all")))
    left = (F.col("due") - F.sum("whole").over(month)).cast("bigint")
    place = F.row_number().over(month.orderBy(F.desc("lost"), F.asc_nulls_last("master_sku")))
    share = F.col("whole") + F.when(place <= left, 1).otherwise(0)
    amount = (F.when(F.col("total") < 0, -share).otherwise(share).cast("decimal(20,0)") / 100).cast(MONEY)
    return weighed.select("month", "fee", "master_sku", "sales", amount.alias("amount"))


def daily_rates(days: DataFrame, rates: DataFrame) -> DataFrame:
    """US dollars for one unit of a currency on each of ``days`` (currency,
    day): the latest rate published up to that day. A later sheet row corrects
    an earlier one; a rate that cannot be read is left out."""
    rate = decimal_or_null(strip("usd_rate"))
    published = (rates.select(F.upper(strip("currency")).alias("currency"), iso_date("rate_date").alias("on"), rate.alias("rate"), "row_no")
                 .where(F.col("on").isNotNull() & F.col("rate").isNotNull()))
    # One row per currency and published day meets one row per day asked for.
    met = days.join(F.broadcast(published), "currency").where(F.col("on") <= F.col("day"))
    found = met.groupBy("currency", "day").agg(F.max_by("rate", F.struct("on", "row_no")).alias("rate"))
    dollars = days.where(F.col("currency") == "USD").select("currency", "day", F.lit(1).cast(COST).alias("rate"))
    return found.where(F.col("currency") != "USD").unionByName(dollars)


def settled_by_day(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per account, day and master SKU, all settled money and the units sold.
    Money without a mapped SKU forms a group."""
    sold = (F.col("transaction_type") == "Order") & (component("amount_description", "amount_type") == PRINCIPAL)
    lines = file_lines(raw, keep=("sku", "transaction_type", "amount_type", "amount_description", "quantity_purchased"))
    by_sku = (lines.withColumn("account", account_of("source_file")).where(F.col("account").isNotNull())
              .groupBy("account", "month", F.col("posted").alias("day"), "sku")
              .agg(money_sum("value").alias("amount"), F.sum(F.when(sold, whole_number("quantity_purchased"))).alias("units")))
    return (with_master_sku(by_sku, mapping).groupBy("account", "month", "day", "master_sku")
            .agg(money_sum("amount").alias("amount"), F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units")))


def priced_lots(lots: DataFrame, rates: DataFrame) -> DataFrame:
    """Goods received, with each unit's cost in US dollars (null if the sheet
    or the exchange rates do not tell) and the numbers of the units within their
    master SKU: from ``first``, before ``end``."""
    units = whole_number("quantity")
    sound = stored(lots.select("lot_no", strip("sku").alias("master_sku"), iso_date("received_on").alias("day"), units.alias("units"),
                               decimal_or_null(strip("unit_cost")).alias("unit_cost"), F.upper(strip("currency")).alias("currency"))
                   .where(F.col("day").isNotNull() & (F.col("units") > 0)), "lots")
    priced = lookup(sound, stored(daily_rates(sound.select("currency", "day").distinct(), rates), "rates"), ["currency", "day"])
    end = F.sum("units").over(Window.partitionBy("master_sku").orderBy("day", "lot_no"))
    return priced.select("master_sku", (F.col("unit_cost") * F.col("rate")).cast(UNIT_DOLLARS).alias("dollars"),
                         (end - F.col("units")).alias("first"), end.alias("end"))


def fifo_cost_of_sales(settled: DataFrame, lots: DataFrame) -> DataFrame:
    """Per month and master SKU, what the units sold had cost: the n-th unit sold
    costs what the n-th unit received did. ``settled`` is ``settled_by_day`` and
    ``lots`` is ``priced_lots``. Units beyond all lots, or of lots without a
    cost, are counted as uncosted."""
    months = (settled.where(F.col("master_sku").isNotNull() & ~is_shipping_sku()).groupBy("month", "master_sku")
              .agg(F.sum("units").alias("units")).where("units > 0"))
    until = F.sum("units").over(Window.partitionBy("master_sku").orderBy("month"))
    sold = stored(months.withColumn("until", until).withColumn("since", until - F.col("units")), "units-sold")
    met = sold.join(lots, "master_sku", "left").where(F.col("end").isNull() | (F.col("end") > 0))
    taken = F.greatest(F.least("until", "end") - F.greatest("since", "first"), F.lit(0)).cast("bigint")
    costed = F.when(F.col("dollars").isNotNull(), F.coalesce(taken, F.lit(0))).otherwise(0)
    cost = F.coalesce(F.sum(F.col("dollars") * costed.cast("decimal(12,0)")), F.lit(0)).cast(DOLLARS)
    return (met.groupBy("month", "master_sku", "units").agg(F.sum(costed).alias("costed"), cost.alias("cost"))
            .select("month", "master_sku", "units", (F.col("units") - F.col("costed")).alias("uncosted_units"), "cost"))


def consolidated_profit(settled: DataFrame, costs: DataFrame, rates: DataFrame) -> DataFrame:
    """Per month and master SKU, the profit of both accounts in US dollars.
    Canadian money is converted at the rate of the day it was posted. ``costs``
    is ``fifo_cost_of_sales`` of the same ``settled``."""
    money = settled.withColumn("currency", F.when(F.col("account") == "CA", "CAD").otherwise("USD"))
    known = stored(daily_rates(money.select("currency", "day").distinct(), rates), "rates")
    dollars = F.col("amount") * F.col("rate")
    whole = F.count(F.lit(1)) == F.count("rate")
    totals = (lookup(money, known, ["currency", "day"]).groupBy("month", "master_sku")
              .agg(F.sum("units").cast("bigint").alias("units"), F.when(whole, F.sum(dollars)).cast(DOLLARS).alias("net_proceeds")))
    found = lookup(totals, costs.select("month", "master_sku", "uncosted_units", F.col("cost").alias("fifo")), ["month", "master_sku"])
    cost = F.when((F.col("units") <= 0) | is_shipping_sku(), F.lit(0)).when(F.col("uncosted_units") == 0, F.col("fifo")).cast(DOLLARS)
    return (found.select("month", "master_sku", "units", "net_proceeds", cost.alias("cost"))
            .withColumn("profit", (F.col("net_proceeds").cast("decimal(36,8)") - F.col("cost").cast("decimal(36,8)")).cast(DOLLARS)))
