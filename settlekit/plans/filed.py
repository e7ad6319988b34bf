"""Filed reports, brought up to date after a later delivery.

A stored report is kept by month. When files arrive later, only the months whose
rows change are written anew; the files of all others stay as they are."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.plans.reports import build_reports
from settlekit.profiles import Profile
from settlekit.session import stored
from settlekit.sources.tables import Tables
from settlekit.sources.writers import read_files, write_files

# The reports that are filed, by their names among all reports.
FILED = {"summary": "summary", "details": "order_details", "import": "order_import"}


def with_delivery(t: Tables, later: DataFrame) -> Tables:
    """The tables once the settlement files in ``later`` have arrived, each of
    which replaces an earlier file of its name."""
    lines = t.settlement_lines
    kept = lines.join(later.select("source_file").distinct(), "source_file", "left_anti")
    ledger = stored(kept.select(*lines.columns).unionByName(later.select(*lines.columns)), "ledger")
    return t.replaced(settlement_lines=ledger)


def write_months(report: DataFrame, months: DataFrame, path: str) -> None:
    """Replace the stored rows of ``months`` (month) by those of ``report``."""
    write_files(report.join(F.broadcast(months), "month", "left_semi"), months, path, ("month",), key="month")


def file_reports(t: Tables, prof: Profile | str, root: str) -> None:
    """Store the filed reports of a profile below the new folder ``root``."""
    built = build_reports(t, prof)
    for name, report in FILED.items():
        rows = stored(built[report], name)
        write_months(rows, rows.select("month").distinct(), os.path.join(root, name))


def stored_report(t: Tables, root: str, name: str, like: DataFrame) -> DataFrame:
    found = read_files(t.spark, os.path.join(root, name), key="month")
    return like.limit(0) if found is None else found.select(*like.columns)


def refresh_reports(t: Tables, prof: Profile | str, root: str) -> DataFrame:
    """Bring the reports below ``root`` to what ``t`` says now. Returns, for each
    report and month, its rows before and now, how many were withdrawn and added,
    and whether the month was written anew."""
    built, found = build_reports(t, prof), None
    for name, report in FILED.items():
        now = stored(built[report], name)
        before = stored_report(t, root, name, now)
        both = before.withColumn("change", F.lit(-1)).unionByName(now.withColumn("change", F.lit(1)))
        # Equal rows of both sides cancel out.
        rows = both.groupBy(*now.columns).agg(F.count(F.when(F.col("change") < 0, 1)).alias("old"),
                                              F.count(F.when(F.col("change") > 0, 1)).alias("new"))
        gone, fresh = (F.greatest(F.col(a) - F.col(b), F.lit(0)) for a, b in (("old", "new"), ("new", "old")))
        months = stored(rows.groupBy("month").agg(
            F.sum("old").alias("filed_rows"), F.sum("new").alias("current_rows"), F.sum(gone).alias("withdrawn_rows"),
            F.sum(fresh).alias("added_rows")).withColumn("is_rewritten", F.col("withdrawn_rows") + F.col("added_rows") > 0), "changes")
        changed = months.where("is_rewritten").select("month")
        if changed.limit(1).count():
            write_months(now, changed, os.path.join(root, name))
        months = months.withColumn("report", F.lit(name))
        found = months if found is None else found.unionByName(months)
    return found.select("report", "month", "filed_rows", "current_rows", "withdrawn_rows", "added_rows", "is_rewritten")
