"""Shared steps of the text jobs: rows with an id and a text, and ranges of a
key whose bounds are fixed before the rows are dealt out."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stands for a missing doc_id while rows pass through Python, and sorts first.
NO_ID = -(1 << 63)

# Texts reach Python in batches of about this size, so that a worker's memory
# does not follow their length.
BATCH_BYTES = "2m"


def bound_batches(rows: DataFrame) -> None:
    """Bound the session's Arrow batches by size as well as by rows."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def texts(docs: DataFrame, *more: str) -> DataFrame:
    """doc_id, the text as UTF-8 bytes (null: empty) and the columns named in
    ``more``; every other column is left out."""
    bound_batches(docs)
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"), *more)


def with_null_ids(rows: DataFrame) -> DataFrame:
    return rows.withColumn("doc_id", F.nullif(F.col("doc_id"), F.lit(NO_ID)))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class Ranges:
    """Consecutive ranges of a 64-bit key: ``first`` holds each range's least
    key and ``before`` the weight of all ranges before it."""

    first: np.ndarray
    before: np.ndarray

    @property
    def count(self) -> int:
        return max(1, len(self.first))

    def find(self, keys: pd.Series) -> np.ndarray:
        """The number of the range that holds each key."""
        return np.maximum(np.searchsorted(self.first, keys.to_numpy(), side="right") - 1, 0)

    def of(self, key: str) -> Column:
        """``find`` as a column. A step that runs Python anyway calls ``find``
        there, which spares each task a second Python worker."""
        return F.pandas_udf(lambda keys: pd.Series(self.find(keys)), "int")(F.col(key))


def ranges(rows: DataFrame, key: str, weight: Column | None = None) -> Ranges:
    """Split the rows into ranges of about equal size by a non-null long key.

    Only the key and weight are read and shuffled; the driver gets one row per
    range. The bounds are plain values from then on, so a task that is run
    again deals its rows to the same ranges."""
    weight = F.lit(1) if weight is None else weight
    dealt = (rows.select(F.col(key).alias("key"), weight.cast("long").alias("weight"))
             .repartitionByRange(shuffle_partitions(rows), "key")
             .withColumn("part", F.spark_partition_id()))
    found = dealt.groupBy("part").agg(F.min("key").alias("first"), F.sum("weight").alias("weight")).collect()
    found.sort(key=lambda r: r["first"])
    weights = np.array([r["weight"] for r in found], dtype=np.int64)
    return Ranges(np.array([r["first"] for r in found], dtype=np.int64), np.cumsum(weights) - weights)


def about(rows: DataFrame, key: str, n: int) -> DataFrame:
    """All rows, or if there are more than ``n``, about ``n`` of them, picked
    by a hash of ``key`` and so the same ones each time."""
    share = min(1.0, n / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))
