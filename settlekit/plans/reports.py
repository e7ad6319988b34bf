"""The full report set of one marketplace account for a date range.

``build_reports`` returns every table of an accounting run as lazy
DataFrames: the monthly summary, quantities, orders, order details and the
import (plus the filtered tax report for Canada). Months are a column, not
a loop, so one plan covers any number of months. ``write`` stores each
report in its own folder, partitioned by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.operators import dimensions, imports, orders, summaries, tax
from settlekit.session import stored
from settlekit.profiles import ALL_DATES, DateRange, profile as as_profile
from settlekit.sources.tables import Tables
from settlekit.sources.writers import write_reports


class EmptyCostSheet(ValueError):
    pass


def require_costs(t: Tables) -> None:
    """A report run needs both cost sheets: an empty one would silently
    leave every product cost unknown, so the run stops instead."""
    for name in ("landed_costs", "fallback_costs"):
        if t.table(name).limit(1).count() == 0:
            raise EmptyCostSheet(f"{name} has no rows")


def build_reports(t: Tables, prof="US", rng: DateRange = ALL_DATES) -> dict[str, DataFrame]:
    prof = as_profile(prof)
    require_costs(t)
    raw = t.settlement_lines
    mapping = dimensions.sku_mapping(t.sku_map)
    juris = tax.order_jurisdictions(t.tax_report) if prof.by_tax_code else None
    # The one pass over order lines: quantities, orders and import follow from it.
    found = stored(orders.order_details(raw, mapping, prof, rng, juris, keep_diagnostics=True), "order-details")
    details = found.drop("principal_lines", "fallback_quantity", "withheld_lines")
    costs = dimensions.product_costs(mapping, dimensions.cost_lookup(t.landed_costs),
                                     dimensions.cost_lookup(t.fallback_costs), prof)
    reports = {
        "summary": summaries.monthly_summary(raw, prof, rng),
        "qty": found.where("principal_lines > 0").select(*orders.LINE_KEY, F.col("qty").alias("quantity")),
        "order": details.select(*orders.LINE_KEY, *orders.AMOUNT_COLUMNS),
        "order_details": details,
        "order_import": imports.order_import(details, costs, prof),
    }
    if prof.by_tax_code:
        day = F.to_date(F.col("tax_calculation_date").try_cast("date"))
        reports["tax_report_filter"] = tax.state_tax_rows(t.tax_report).withColumn("month", F.date_format(day, "yyyyMM"))
    return reports


def write(reports: dict[str, DataFrame], root: str) -> dict[str, str]:
    return write_reports(reports, root)


def report_index(spark, paths: dict[str, str]) -> DataFrame:
    """Rows per written report and month, read back from the folders."""
    parts = []
    for name, path in paths.items():
        df = spark.read.parquet(path)
        month = F.col("month").cast("string") if "month" in df.columns else F.lit(None).cast("string")
        parts.append(df.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("report"), "month", "rows", F.lit(path).alias("path")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
