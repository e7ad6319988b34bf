"""Readers for delivered files: settlement reports (tab-separated), the
Canadian tax report and exported sheets (comma CSV).

Every reader keeps the text exactly as written (no type inference: ``007``
and ``NA`` stay text) and numbers rows in file order, which "last row
wins" rules need. Quoted fields may hold line breaks, so one task reads a file
from end to end, and files are read side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions.joins import broadcast_if_small
from settlekit.session import stored
from settlekit.sources.tables import REPORT_COLUMNS, REQUIRED, MissingColumns, Tables, checked, require_columns, snake_case


def _number_rows_in_files(df: DataFrame, name: str) -> DataFrame:
    """Add ``source_file`` and a 1-based ``name`` counting rows in file order.

    A file's rows lie one after the other in one task, so a row's number is
    its running id less that of the file's first row. The ids depend on how
    Spark deals the files to tasks, so the rows are read once and stored with
    them."""
    tagged = stored(df.select("*", F.col("_metadata.file_path").alias("source_file"),
                              F.monotonically_increasing_id().alias("_id")), "file-rows")
    firsts = stored(tagged.groupBy("source_file").agg(F.min("_id").alias("_first")), "first-rows")
    return (tagged.join(broadcast_if_small(firsts), "source_file")
            .withColumn(name, F.col("_id") - F.col("_first") + 1).drop("_id", "_first"))


def _widest(spark: SparkSession, paths: str | list[str]) -> int:
    """The most tab-separated cells that any line has."""
    tabs = F.length("value") - F.length(F.replace("value", F.lit("\t")))
    return (spark.read.option("recursiveFileLookup", True).text(paths).agg(F.max(tabs)).first()[0] or 0) + 1


def read_settlement_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Settlement reports (files, or folders with all below them): UTF-8, tab-separated, with a header naming the 24
    report columns (``-`` or ``_``) in any order. Returns the ledger's
    raw-line layout: every report column as text, ``source_file`` and
    ``line_no`` (1 = the control row).

    Each file's own header binds its columns by name, so files whose
    columns come in different orders read correctly in one pass: rows are
    read as positional text, the header row of each file (its first row) is
    kept in a small per-file table, and every report column is picked from
    the position its file's header gives it. A file missing a report column
    is an error."""
    width = _widest(spark, paths)
    schema = ", ".join(f"_c{i} string" for i in range(width))
    read = (spark.read.schema(schema).option("header", False).option("sep", "\t").option("multiLine", True)
             .option("recursiveFileLookup", True).option("quote", '"').option("escape", '"').csv(paths))
    numbered = _number_rows_in_files(read.select(F.array(*read.columns).alias("_cells")), "_row")
    names = F.transform("_cells", lambda c: F.regexp_replace(F.trim(c), "-", "_"))
    headers = stored(numbered.filter(F.col("_row") == 1).select("source_file", names.alias("_header")))
    missing = (headers.select("source_file", F.array_except(F.array(*[F.lit(c) for c in REPORT_COLUMNS]),
                                                            "_header").alias("missing"))
               .filter(F.size("missing") > 0).limit(5).collect())
    if missing:
        detail = "; ".join(f"{r.source_file}: {', '.join(r.missing)}" for r in missing)
        raise MissingColumns(f"settlement file lacks report columns: {detail}")
    # Where each report column lies is found once per file, not for every row.
    # One header row per file: broadcast once its row count is proven small.
    places = stored(headers.select("source_file", *[
        (F.array_position("_header", c).cast("int") - 1).alias(f"_{c}") for c in REPORT_COLUMNS]), "places")
    data = numbered.filter(F.col("_row") > 1).join(broadcast_if_small(places, 100_000), "source_file")
    picked = [F.get("_cells", F.col(f"_{c}")).alias(c) for c in REPORT_COLUMNS]
    lines = data.select(*picked, "source_file", (F.col("_row") - 1).alias("line_no"))
    return lines.withColumn("settlement_id", F.col("settlement_id").try_cast("bigint"))


def read_csv_export(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """A sheet or report exported as comma CSV with a header; all text, an
    empty cell as ``''``, plus ``row_no`` counting data rows from 1 in file
    order."""
    df = (spark.read.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
          .option("inferSchema", False).csv(paths))
    return _number_rows_in_files(df, "row_no").drop("source_file").fillna("")


def read_tax_report_file(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The Canadian tax report export: headers stripped, inner spaces turned
    into ``_``, compared ignoring case; ``order_id``, ``jurisdiction_level``
    and ``jurisdiction_name`` are required."""
    df = read_csv_export(spark, paths)
    return require_columns(snake_case(df), REQUIRED["tax_report"], "tax report")


def read_sheet(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """A mapping or cost sheet export with normalised (snake_case) headers."""
    return snake_case(read_csv_export(spark, paths))


def open_files(spark: SparkSession, settlements: str | list[str], sku_map: str, landed_costs: str,
               fallback_costs: str, tax_report: str | None = None) -> Tables:
    """The input tables of a report run from delivered files: settlement
    reports, the exported mapping and cost sheets and, for the Canadian
    account, the tax report. The settlement lines are stored by column, as every
    report reads them again."""
    lines = stored(read_settlement_files(spark, settlements), "settlement-lines")
    read = {"settlement_lines": lines, "sku_map": read_sheet(spark, sku_map),
            "landed_costs": read_sheet(spark, landed_costs), "fallback_costs": read_sheet(spark, fallback_costs)}
    if tax_report:
        read["tax_report"] = read_tax_report_file(spark, tax_report)
    return Tables(spark, "", {name: checked(name, df) for name, df in read.items()})
