"""Questions of order in time: the sale before a refund, settlement periods that
overlap or leave gaps, and orders that months have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from settlekit.functions.dates import date_in_file_format, month_of, posted_time, time_in_file_format
from settlekit.functions.text import account_of, is_plain_money, money, whole_number
from settlekit.operators.ledger import control_lines, detail_lines
from settlekit.session import stored

# Entries of a theta sketch, as a power of two: up to twice as many orders are
# counted exactly, beyond that the error stays near 0.15% of the months' orders.
SKETCH = 17


def refund_price_reference(raw: DataFrame) -> DataFrame:
    """For each refunded principal line, the latest earlier sale of the same SKU
    in the same account, and its unit price. Of sales at one moment, that of the
    largest file name and line number counts.

    Sales and refunds are put in order day by day, so that not even a SKU with
    very many lines lies in one task. Refunds that come first on their day take
    the last sale of an earlier day, of which one row per SKU and day is kept."""
    lines = detail_lines(raw, (F.col("amount_type") == "ItemPrice") & (F.col("amount_description") == "Principal")
                         & is_plain_money("amount") & F.col("transaction_type").isin("Order", "Refund"),
                         ["source_file", "line_no", "transaction_type", "order_id", "sku", "amount", "posted_date_time", "quantity_purchased"])
    units = whole_number("quantity_purchased")
    typed = stored(lines.select("source_file", "line_no", "order_id", "sku", account_of("source_file").alias("account"),
                                posted_time("posted_date_time", "source_file").alias("time"), money("amount").alias("amount"),
                                units.alias("units"), (F.col("transaction_type") == "Refund").alias("refund")), "principal-lines")
    placed = typed.where(F.col("time").isNotNull() & F.col("sku").isNotNull() & (F.col("refund") | (F.col("units") > 0)))
    sale = F.when(~F.col("refund"), F.struct("time", "source_file", "line_no", (F.col("amount").cast("double") / F.col("units")).alias("price")))
    events = placed.withColumn("sale", sale).withColumn("day", F.to_date("time"))
    key = ["account", "sku", "day"]
    # A refund comes before sales of the same moment.
    in_day = Window.partitionBy(*key).orderBy("time", F.desc("refund"), "source_file", "line_no").rowsBetween(Window.unboundedPreceding, 0)
    here = events.withColumn("found", F.last("sale", ignorenulls=True).over(in_day)).where("refund")
    earlier = Window.partitionBy("account", "sku").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (events.groupBy(*key).agg(F.max("sale").alias("last"))
            .select(*key, F.last("last", ignorenulls=True).over(earlier).alias("before")))
    columns = ["source_file", "line_no", "order_id", "sku", F.col("time").alias("refund_time"), F.col("amount").alias("refund_amount")]
    met = here.join(days, key, "left").withColumn("sold", F.coalesce("found", "before"))
    result = met.select(*columns, F.col("sold.source_file").alias("sale_file"), F.col("sold.line_no").alias("sale_line_no"),
                        F.col("sold.time").alias("sale_time"), F.col("sold.price").alias("sale_price"))
    rest = typed.where(F.col("refund") & (F.col("time").isNull() | F.col("sku").isNull())).select(*columns)
    return result.unionByName(rest, allowMissingColumns=True)


def settlement_period_overlaps(*ledgers: DataFrame) -> DataFrame:
    """Per account, stretches of time that several settlement periods cover, or
    none does, between its first and last period. A period that several files
    state counts once; periods without both ends or length are left out."""
    periods = None
    for raw in ledgers:
        time = lambda c: time_in_file_format(c, "source_file")
        own = control_lines(raw, "settlement_id", "settlement_start_date", "settlement_end_date").select(
            account_of("source_file").alias("account"), "settlement_id", time("settlement_start_date").alias("start"),
            time("settlement_end_date").alias("end"))
        periods = own if periods is None else periods.unionByName(own)
    sound = periods.where(F.col("account").isNotNull() & (F.col("start") < F.col("end"))).distinct()
    # The number of periods changes only where more begin than end, or fewer.
    steps = F.explode(F.array(F.struct(F.col("start").alias("time"), F.lit(1).alias("step")),
                              F.struct(F.col("end").alias("time"), F.lit(-1).alias("step")))).alias("at")
    changes = (sound.select("account", steps).groupBy("account", F.col("at.time").alias("from_time"))
               .agg(F.sum("at.step").alias("step")).where("step != 0"))
    account = Window.partitionBy("account").orderBy("from_time")
    covered = F.sum("step").over(account.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint")
    return (changes.withColumn("settlements", covered).withColumn("to_time", F.lead("from_time").over(account))
            .where(F.col("to_time").isNotNull() & (F.col("settlements") != 1))
            .select("account", "from_time", "to_time", F.when(F.col("settlements") == 0, "gap").otherwise("overlap").alias("kind"),
                    "settlements"))


def order_overlap_by_month(raw: DataFrame) -> DataFrame:
    """For any two months, about how many orders have lines in both. Each month
    is reduced to one sketch of its orders; only sketches meet."""
    posted = date_in_file_format("posted_date", "source_file")
    orders = (raw.where(F.col("transaction_type").isNotNull() & F.col("order_id").isNotNull() & posted.isNotNull())
              .select(month_of(posted).alias("month"), "order_id"))
    months = stored(orders.groupBy("month").agg(F.theta_sketch_agg("order_id", SKETCH).alias("orders")), "order-sketches")
    names = F.array(*[F.lit(r["month"]) for r in months.select("month").orderBy("month").collect()]).cast("array<string>")
    later = F.explode(F.filter(names, lambda m: m > F.col("month"))).alias("month_b")
    pairs = months.select(F.col("month").alias("month_a"), F.col("orders").alias("a"), later).join(
        months.select(F.col("month").alias("month_b"), F.col("orders").alias("b")), "month_b")
    return pairs.select("month_a", "month_b", F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("shared_orders"))
