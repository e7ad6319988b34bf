"""Delivery and data-quality checks of settlement files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.functions.dates import date_in_file_format, day_in_file_format, month_close, time_in_file_format
from settlekit.functions.joins import broadcast_if_small
from settlekit.functions.money import money_sum
from settlekit.functions.text import account_of, is_plain_money, money
from settlekit.operators.ledger import LINE_ID, control_lines, detail_lines, file_lines, is_control


def repeated_line_report(raw: DataFrame) -> DataFrame:
    """Line ids delivered more than once: copies, and whether all copies are
    equal in every column (nulls equal)."""
    # Each row is reduced to two independent hashes of its null-tagged
    # values, so long texts stay out of the shuffle; copies are identical
    # when a single (hash, hash) pair occurs.
    tagged = [F.coalesce(F.concat(F.lit("v"), F.col(c).cast("string")), F.lit("n")) for c in raw.columns]
    per_row = raw.select(*LINE_ID, F.xxhash64(*tagged).alias("h1"), F.hash(*tagged).alias("h2"))
    return (per_row.groupBy(*LINE_ID)
            .agg(F.count(F.lit(1)).alias("copies"),
                 (F.countDistinct("h1", "h2") == 1).alias("identical"))
            .filter(F.col("copies") > 1))


def late_posted_lines(raw: DataFrame) -> DataFrame:
    """Per settlement and month, lines posted before the settlement began."""
    starts = (control_lines(raw, "settlement_id", "settlement_start_date")
              .select("settlement_id",
                      day_in_file_format("settlement_start_date", "source_file").alias("start_date"))
              .filter(F.col("start_date").isNotNull())
              .groupBy("settlement_id").agg(F.min("start_date").alias("start_date")))
    lines = file_lines(raw, keep=("settlement_id",)).select("settlement_id", "posted", "month", "value")
    # One start date per settlement: shipped to the tasks, so a settlement
    # holding a large share of the lines never meets them in one task.
    late = lines.join(broadcast_if_small(starts), "settlement_id").filter(F.col("posted") < F.col("start_date"))
    return (late.groupBy("settlement_id", "month")
            .agg(F.count(F.lit(1)).alias("late_lines"), money_sum("value").alias("late_amount"),
                 F.max(F.datediff("start_date", "posted")).cast("int").alias("max_days_early")))


def file_arrival_lag(raw: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per delivered file: first arrival, deliveries, deposit time and lag."""
    firsts = (arrivals.groupBy("source_file")
              .agg(F.min("received_at").alias("first_received"), F.count(F.lit(1)).alias("deliveries"),
                   F.min("settlement_id").alias("settlement_id")))
    deposits = (control_lines(raw, "settlement_id", "deposit_date")
                .select("source_file", time_in_file_format("deposit_date", "source_file").alias("deposit_time"))
                .groupBy("source_file").agg(F.min("deposit_time").alias("deposit_time")))
    j = firsts.join(deposits, "source_file", "left")
    lag = (F.unix_micros(F.col("first_received")) - F.unix_micros(F.col("deposit_time"))) / F.lit(3_600_000_000.0)
    return j.select("source_file", "settlement_id", "first_received", "deliveries", "deposit_time",
                    lag.alias("lag_hours"), (lag > 72).alias("is_late"))


def ledger_quality_report(raw: DataFrame) -> DataFrame:
    """Per settlement file: row counts, repeated rows and invalid lines."""
    per_file = (raw.groupBy("source_file")
                .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("line_no").alias("distinct_lines"),
                     F.max(is_control().cast("int")).alias("ctl")))
    d = detail_lines(raw, cols=["source_file", "line_no", "transaction_type", "amount", "posted_date",
                                "sku", "shipment_id"])
    posted = date_in_file_format("posted_date", "source_file")
    is_order = F.col("transaction_type") == "Order"
    checks = (d.groupBy("source_file")
              .agg(F.count(F.when(~is_plain_money("amount"), 1)).alias("bad_amount"),
                   F.count(F.when(posted.isNull(), 1)).alias("bad_date"),
                   F.count(F.when(is_order & F.col("sku").isNull(), 1)).alias("null_sku_order_lines"),
                   F.count(F.when(F.col("transaction_type").isin("Order", "Refund")
                                  & F.col("shipment_id").isNull(), 1)).alias("null_shipment_lines")))
    j = per_file.join(checks, "source_file", "left")
    zero = F.lit(0).cast("bigint")
    return j.select("source_file", "rows", "distinct_lines",
                    (F.col("rows") - F.col("distinct_lines")).alias("repeated_rows"),
                    *[F.coalesce(c, zero).alias(c) for c in
                      ("bad_amount", "bad_date", "null_sku_order_lines", "null_shipment_lines")],
                    (F.col("ctl") == 1).alias("has_control"))


def late_line_restatement(raw: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per month, money that arrived after the month closed (00:00 UTC on
    the 6th of the next month)."""
    firsts = arrivals.groupBy("source_file").agg(F.min("received_at").alias("arrived"))
    lines = file_lines(raw).select("source_file", "month", "value").join(broadcast_if_small(firsts), "source_file")
    late = F.col("arrived") >= month_close("month")
    return (lines.groupBy("month")
            .agg(F.count(F.lit(1)).alias("lines"), money_sum("value").alias("amount"),
                 F.count(F.when(late, 1)).alias("late_lines"),
                 money_sum(F.when(late, F.col("value"))).alias("late_amount")))


def cross_marketplace_lines(raw: DataFrame) -> DataFrame:
    """Per account and month, lines of another marketplace (null included)."""
    acct = account_of("source_file")
    own = F.when(acct == "US", F.lit("Amazon.com")).when(acct == "CA", F.lit("Amazon.ca"))
    lines = (file_lines(raw, keep=("marketplace_name", "order_id")).withColumn("account", acct)
             .filter(F.col("account").isNotNull()
                     & (F.col("marketplace_name").isNull() | (F.col("marketplace_name") != own))))
    return (lines.groupBy("account", "month", "marketplace_name")
            .agg(F.count(F.lit(1)).alias("lines"), money_sum("value").alias("amount"),
                 F.countDistinct("order_id").alias("orders")))


def refunds_without_order(raw: DataFrame) -> DataFrame:
    """Refunded orders that never appear as a settled order line."""
    d = detail_lines(raw, F.col("order_id").isNotNull() & F.col("transaction_type").isin("Order", "Refund"),
                     cols=["source_file", "line_no", "transaction_type", "order_id", "amount"])
    ordered = d.filter(F.col("transaction_type") == "Order").select("order_id").distinct()
    refunds = d.filter(F.col("transaction_type") == "Refund")
    return (refunds.join(ordered, "order_id", "left_anti").groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("refund_lines"), money_sum(money("amount")).alias("refund_amount"),
                 F.min("source_file").alias("first_file")))


def order_lifecycle(raw: DataFrame) -> DataFrame:
    """Per order: first order and refund dates, days between, net amount
    over all its lines and number of settlements."""
    posted = date_in_file_format("posted_date", "source_file")
    cols = ["source_file", "line_no", "order_id", "transaction_type", "settlement_id", "posted_date", "amount"]
    d = (detail_lines(raw, F.col("order_id").isNotNull() & posted.isNotNull(), cols)
         .select("order_id", "transaction_type", "settlement_id",
                 date_in_file_format("posted_date", "source_file").alias("posted"),
                 money("amount").alias("value")))
    tt = F.col("transaction_type")
    agg = (d.groupBy("order_id")
           .agg(F.min(F.when(tt == "Order", F.col("posted"))).alias("first_order_date"),
                F.min(F.when(tt == "Refund", F.col("posted"))).alias("first_refund_date"),
                money_sum("value").alias("net_amount"),
                F.countDistinct("settlement_id").alias("settlements"),
                F.count(F.when(tt.isin("Order", "Refund"), 1)).alias("n")))
    return agg.filter(F.col("n") > 0).select(
        "order_id", "first_order_date", "first_refund_date",
        F.datediff("first_refund_date", "first_order_date").cast("int").alias("days_to_refund"),
        "net_amount", "settlements")
