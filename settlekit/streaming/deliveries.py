"""Continuous processing of delivered settlement files.

Deliveries land as files in an inbox folder; Structured Streaming picks
them up in arrival (modification time) order, a bounded number per
micro-batch, and hands each batch to a handler. Progress is checkpointed,
so a restarted job resumes with the first batch not yet committed, and a
batch interrupted mid-way is run again with the same id and files.

Every handler here is idempotent: it rebuilds the complete current content
of the files a batch touches from a durable line store (earlier deliveries
plus this one, each line once), recomputes its outputs for those files with
the same functions as the batch jobs, and replaces their rows. Running
a batch twice therefore leaves every table as running it once, which makes
the writes exactly-once under restarts and re-deliveries alike, and a late
line simply restates the files and months it belongs to.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlekit.session import stored
from settlekit.sources.tables import RAW_LINE_SCHEMA
from settlekit.sources.writers import read_files, write_files


def delivery_stream(spark: SparkSession, inbox: str, files_per_batch: int = 1) -> DataFrame:
    """Raw lines of the files delivered into ``inbox``, oldest first, with the
    time and path of their ``delivery``."""
    return (spark.readStream.schema(RAW_LINE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(inbox)
            .select("*", F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("delivery")))


def run_until_caught_up(spark: SparkSession, inbox: str, checkpoint: str,
                        handler: Callable[[DataFrame, int], None], files_per_batch: int = 1):
    """Process every delivery present now, batch by batch, then stop."""
    query = (delivery_stream(spark, inbox, files_per_batch).writeStream
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handler)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


class LineStore:
    """Every line delivered so far, each ``(source_file, line_no)`` once."""

    def __init__(self, path: str):
        self.path = path

    def current(self, spark: SparkSession, batch: DataFrame) -> DataFrame:
        """The full current content of the files in ``batch``: its lines, and
        the stored ones that it does not bring again. A line delivered anew
        replaces its earlier version, also one of the same batch (the latest
        ``delivery`` counts, where the batch has that column); one that is
        missing stays, as a delivery of lines may hold part of a file only.
        Only the deliveries of the batch's own files are read."""
        cols = [c.split()[0] for c in RAW_LINE_SCHEMA.split(", ")]
        lines = batch
        if "delivery" in batch.columns:
            versions = Window.partitionBy("source_file", "line_no").orderBy(F.desc("delivery"))
            lines = batch.withColumn("_version", F.rank().over(versions)).where("_version = 1")
        lines = lines.select(*cols).distinct()
        earlier = read_files(spark, self.path, stored(batch.select("source_file").distinct(), "delivered-files"))
        if earlier is not None:
            kept = earlier.select(*cols).join(batch.select("source_file", "line_no"), ["source_file", "line_no"], "left_anti")
            lines = lines.unionByName(kept)
        return stored(lines, "delivered-lines")

    def replace(self, content: DataFrame) -> None:
        write_files(content, content, self.path)


def job_paths(root: str, *names: str) -> dict[str, str]:
    return {n: os.path.join(root, n) for n in names}
