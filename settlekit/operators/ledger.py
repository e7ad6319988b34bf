"""Settlement ledger: detail lines, control rows and typed base lines.

A settlement file's first line is a control row (the stated total, the
period and the deposit date); every other line is a detail line carrying
one money component of a transaction. Files may be delivered more than
once, so a ``(source_file, line_no)`` pair can occur several times; all
copies are identical and every job counts such a line once.

Row filters are applied *before* de-duplication: copies are identical,
so the result is the same and far less data reaches the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions.dates import (
    date_in_file_format, day_in_file_format, month_of, parse_date, time_in_file_format,
)
from settlekit.functions.text import MONEY, account_of, is_plain_money, is_whole_number, money
from settlekit.profiles import ALL_DATES, DateRange, Profile, profile as as_profile

LINE_ID = ["source_file", "line_no"]


def is_detail() -> Column:
    return F.col("transaction_type").isNotNull()


def is_control() -> Column:
    return F.col("transaction_type").isNull() & F.col("total_amount").isNotNull()


# Columns most ledger jobs read; control-row texts and merchant ids are left
# out so that de-duplication shuffles only what the jobs use.
LINE_COLUMNS = ["source_file", "line_no", "settlement_id", "transaction_type", "order_id",
                "shipment_id", "sku", "marketplace_name", "amount_type", "amount_description",
                "amount", "posted_date", "quantity_purchased"]


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per ``(source_file, line_no)``.

    Copies of a line are identical in every column, so a plain ``distinct``
    over the projected columns is the de-duplication. It plans as a hash
    aggregate with map-side combining; and since its keys include every
    column, an earlier hash partitioning on any of them is reused without
    another shuffle."""
    return df.distinct()


def detail_lines(raw: DataFrame, where: Column | None = None,
                 cols: list[str] | None = None) -> DataFrame:
    """Distinct detail lines (``transaction_type`` set), optionally filtered,
    with ``cols`` (default ``LINE_COLUMNS``; must hold the line id)."""
    cond = is_detail() if where is None else (is_detail() & where)
    return distinct_lines(raw.filter(cond).select(*(cols or LINE_COLUMNS)))


def control_lines(raw: DataFrame, *cols: str) -> DataFrame:
    """Distinct control rows with their file, line number and ``cols``."""
    return distinct_lines(raw.filter(is_control()).select("source_file", "line_no", *cols))


def in_range(date_col: Column, rng: DateRange) -> Column:
    cond = date_col.isNotNull()
    if rng.start is not None:
        cond = cond & (date_col >= F.lit(rng.start))
    if rng.end is not None:
        cond = cond & (date_col <= F.lit(rng.end))
    return cond


# Every base line keeps its id, amount and posted date; jobs name the rest,
# so de-duplication shuffles only the columns a job reads.
BASE_COLUMNS = ["source_file", "line_no", "amount", "posted_date"]


def _with_base(keep) -> list[str]:
    return BASE_COLUMNS + [c for c in keep if c not in BASE_COLUMNS]


def profile_lines(raw: DataFrame, prof: Profile | str, rng: DateRange = ALL_DATES,
                  where: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Base lines of a profile report: distinct detail lines with plain money
    and a posted date that parses in the profile's format, inside the range,
    with the columns in ``keep``. Adds ``value`` (the amount as decimal),
    ``posted`` (date) and ``month``."""
    prof = as_profile(prof)
    posted = parse_date("posted_date", prof.date_format)
    cond = is_plain_money("amount") & in_range(posted, rng)
    if where is not None:
        cond = cond & where
    return (detail_lines(raw, cond, _with_base(keep))
            .withColumn("value", money("amount"))
            .withColumn("posted", parse_date("posted_date", prof.date_format))
            .withColumn("month", month_of("posted")))


def file_lines(raw: DataFrame, where: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct detail lines with plain money and a posted date valid in
    their own file's format (``us`` folder ``yyyy-M-d``, ``ca`` ``d.M.yyyy``),
    with the columns in ``keep``. Adds ``value``, ``posted`` and ``month``."""
    posted = date_in_file_format("posted_date", "source_file")
    cond = is_plain_money("amount") & posted.isNotNull()
    if where is not None:
        cond = cond & where
    return (detail_lines(raw, cond, _with_base(keep))
            .withColumn("value", money("amount"))
            .withColumn("posted", date_in_file_format("posted_date", "source_file"))
            .withColumn("month", month_of("posted")))


def settlement_control_rows(raw: DataFrame) -> DataFrame:
    """One row per settlement file with a control row: its period and deposit
    as UTC timestamps, stated total, currency and count of detail lines."""
    control = (control_lines(raw, "settlement_id", "settlement_start_date", "settlement_end_date", "deposit_date",
                             "total_amount", "currency")
               .select("source_file", "settlement_id",
                       time_in_file_format("settlement_start_date", "source_file").alias("start_time"),
                       time_in_file_format("settlement_end_date", "source_file").alias("end_time"),
                       time_in_file_format("deposit_date", "source_file").alias("deposit_time"),
                       F.col("total_amount").try_cast(MONEY).alias("total_amount"),
                       "currency")
               .dropDuplicates(["source_file"]))
    counts = (raw.filter(is_detail()).groupBy("source_file")
              .agg(F.countDistinct("line_no").alias("detail_lines")))
    return (control.join(counts, "source_file", "left")
            .select("source_file", "settlement_id", "start_time", "end_time", "deposit_time",
                    "total_amount", "currency",
                    F.coalesce("detail_lines", F.lit(0)).cast("bigint").alias("detail_lines")))


def reconcile_parts(raw: DataFrame) -> DataFrame:
    """Per file and settlement: sum of plain amounts, lines skipped for a
    non-plain amount, and the stated total of its control rows."""
    lines = (detail_lines(raw, cols=["source_file", "line_no", "settlement_id", "amount"])
             .select("source_file", "settlement_id", money("amount").alias("value"))
             .groupBy("source_file", "settlement_id")
             .agg(F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY).alias("line_total"),
                  F.count(F.when(F.col("value").isNull(), 1)).alias("skipped_lines")))
    control = (control_lines(raw, "settlement_id", "total_amount")
               .groupBy("source_file", "settlement_id")
               .agg(F.sum(F.col("total_amount").try_cast(MONEY)).cast(MONEY).alias("control_total")))
    return lines.join(control, ["source_file", "settlement_id"], "full")


def reconcile_from_parts(parts: DataFrame) -> DataFrame:
    """Per settlement: line total against the stated control total."""
    totals = (parts.groupBy("settlement_id")
              .agg(F.coalesce(F.sum("line_total"), F.lit(0)).cast(MONEY).alias("line_total"),
                   F.sum("control_total").cast(MONEY).alias("control_total"),
                   F.coalesce(F.sum("skipped_lines"), F.lit(0)).cast("bigint").alias("skipped_lines")))
    diff = (F.col("line_total") - F.col("control_total")).cast(MONEY)
    return totals.select(
        "settlement_id", "line_total", "control_total", diff.alias("difference"),
        F.when(F.col("control_total").isNotNull(), diff == 0).alias("is_balanced"), "skipped_lines")


def reconcile_settlements(raw: DataFrame) -> DataFrame:
    """Per settlement: sum of its detail lines against the control total.
    Both sides are reduced per file first, so a settlement's lines never
    meet in one task."""
    return reconcile_from_parts(reconcile_parts(raw))


def posted_date_bounds(raw: DataFrame) -> DataFrame:
    """Earliest and latest valid posted date per account, with line counts."""
    lines = (detail_lines(raw, cols=["source_file", "line_no", "posted_date"])
             .select(account_of("source_file").alias("account"),
                     date_in_file_format("posted_date", "source_file").alias("posted"))
             .filter(F.col("account").isNotNull()))
    return (lines.groupBy("account")
            .agg(F.min("posted").alias("first_date"), F.max("posted").alias("last_date"),
                 F.count("posted").alias("valid_lines"),
                 F.count(F.when(F.col("posted").isNull(), 1)).alias("invalid_lines"))
            .filter(F.col("valid_lines") > 0))


def deposit_totals(raw: DataFrame) -> DataFrame:
    """Stated deposits per deposit date and currency, from the control rows."""
    control = control_lines(raw, "deposit_date", "currency", "settlement_id", "total_amount").select(
        day_in_file_format("deposit_date", "source_file").alias("deposit_date"),
        "currency", "settlement_id", F.col("total_amount").try_cast(MONEY).alias("total"))
    return (control.groupBy("deposit_date", "currency")
            .agg(F.countDistinct("settlement_id").alias("settlements"),
                 F.sum("total").cast(MONEY).alias("total")))


# Validation checks of a detail line, in the order a reason is reported.
def line_failure() -> Column:
    posted = date_in_file_format("posted_date", "source_file")
    return (F.when(~is_plain_money("amount"), F.lit("bad_amount"))
            .when(F.col("quantity_purchased").isNotNull() & ~is_whole_number("quantity_purchased"),
                  F.lit("bad_quantity"))
            .when(posted.isNull(), F.lit("bad_date")))


def quarantine_bad_lines(raw: DataFrame) -> DataFrame:
    """Detail lines failing validation, with the first failing check."""
    cols = ["source_file", "line_no", "settlement_id", "amount", "quantity_purchased", "posted_date"]
    return (detail_lines(raw, line_failure().isNotNull(), cols)
            .select("source_file", "line_no", "settlement_id",
                    line_failure().alias("reason"),
                    F.col("amount").alias("raw_amount"),
                    F.col("posted_date").alias("raw_posted_date")))
