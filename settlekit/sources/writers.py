"""Report sinks: tables written as Parquet folders, partitioned by month.

A report goes to a folder that does not exist yet. Nothing is overwritten, so
a folder never mixes the months of two runs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions.joins import broadcast_if_small


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("month",),
                fmt: str = "parquet") -> str:
    """Write to the new folder ``path``, with few files per partition; a
    folder that exists is an error."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
    return path


def write_reports(reports: dict[str, DataFrame], root: str, fmt: str = "parquet") -> dict[str, str]:
    """Write each named report to ``root/<name>``, partitioned by month when
    the report has a month column."""
    out = {}
    for name, df in reports.items():
        parts = ("month",) if "month" in df.columns else ()
        out[name] = write_table(df, os.path.join(root, name), parts, fmt)
    return out


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet. Any
    other failure is an error, so that a table which cannot be read is never
    taken for an empty one."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_files(df: DataFrame, files: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                key: str = "source_file") -> str:
    """Add the current content of delivered files to a table.

    ``df`` holds all that the table should have of the files in ``files``
    (``key``), which may be nothing. Rows are stored under a new delivery,
    and only then does the table's log name it as the files' current one. A
    file's earlier rows are thus replaced as a whole, and a write that fails
    half-way changes nothing. With another ``key``, such as a month, the same
    holds for what it names."""
    delivery = f"d{uuid.uuid4().hex}"
    rows = df.withColumn("delivery", F.lit(delivery))
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    rows.write.mode("append").partitionBy("delivery", *partition_by).parquet(path)
    # Deliveries are counted by the log itself, whatever the time on this machine.
    log = read_if_present(df.sparkSession, f"{path}-files")
    last = None if log is None else log.agg(F.max("number")).first()[0]
    (files.select(key).distinct().withColumn("delivery", F.lit(delivery))
     .withColumn("number", F.lit((last or 0) + 1).cast("long")).write.mode("append").parquet(f"{path}-files"))
    return path


def read_files(spark: SparkSession, path: str, files: DataFrame | None = None, key: str = "source_file") -> DataFrame | None:
    """The rows of every file's current delivery; None before the first. With
    ``files`` (``key``), a few whose names the driver can hold, only their
    deliveries are read."""
    rows, log = read_if_present(spark, path), read_if_present(spark, f"{path}-files")
    if rows is None or log is None:
        return None
    if files is not None:
        log = log.join(F.broadcast(files.select(key).distinct()), key, "left_semi")
    current = log.groupBy(key).agg(F.max_by("delivery", "number").alias("delivery"))
    if files is not None:
        rows = rows.where(F.col("delivery").isin([r["delivery"] for r in current.select("delivery").distinct().collect()]))
    # Spark reads the values in folder names as numbers where it can.
    rows = rows.withColumn(key, F.col(key).cast("string"))
    return rows.join(broadcast_if_small(current), [key, "delivery"], "left_semi").drop("delivery")
