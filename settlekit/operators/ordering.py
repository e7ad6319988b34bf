"""Report order: distributed global row numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from settlekit.session import stored


def number_rows(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column numbering ``df`` in ``order``.

    The rows are range-partitioned and sorted by Spark; each sorted
    partition is tagged with its id and the rows' ids within it and
    checkpointed, so both passes below see the same rows. Per-partition
    counts (one row per partition) give each partition's starting offset.
    No task ever holds more than its own partition."""
    tagged = stored(df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = tagged.join(F.broadcast(offsets.select("_pid", "_first", "_offset")), "_pid")
    pos = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint")
    return numbered.withColumn(name, pos).drop("_pid", "_mid", "_first", "_offset")
