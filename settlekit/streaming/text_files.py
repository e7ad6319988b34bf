"""The typed ledger, kept current from settlement text files.

Each delivery is a folder in the inbox with files at their usual paths below it.
The stream follows the files' names only; every batch reads its files by their
own headers. A file delivered again replaces all its earlier lines."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.operators import ingest, ledger
from settlekit.session import stored
from settlekit.sources.files import read_settlement_files
from settlekit.sources.writers import write_files


FILES = "path string, modificationTime timestamp, length long, content binary"


def name_in_delivery(path: str | Column, inbox: str) -> Column:
    """A file's path below its delivery's folder."""
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    below = F.substring_index(plain, f"/{os.path.basename(inbox.rstrip('/'))}/", -1)
    return F.regexp_extract(below, r"^[^/]+/(.*)$", 1)


def text_ledger_handler(spark: SparkSession, inbox: str, root: str):
    """Store the typed ledger and the quarantined lines of a batch's files. Of
    several deliveries of one file in a batch, the last counts. A file without
    all report columns stops the stream."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        name = name_in_delivery(F.col("path"), inbox)
        # One name per file of the batch, whose number is bounded.
        newest = batch.groupBy(name.alias("source_file")).agg(F.max_by("path", F.struct("modificationTime", "path")).alias("path"))
        paths = [r["path"] for r in newest.collect()]
        if not paths:
            return
        read = read_settlement_files(spark, paths)
        lines = stored(read.withColumn("source_file", name_in_delivery(F.col("source_file"), inbox)), "delivered-lines")
        write_files(ingest.typed_ledger(lines), lines, os.path.join(root, "ledger"), ("month",))
        write_files(ledger.quarantine_bad_lines(lines), lines, os.path.join(root, "quarantine"))
    return handle


def run_text_ledger(spark: SparkSession, inbox: str, root: str, files_per_batch: int = 500) -> DataFrame:
    """Take in every file present now, oldest first, and return the ledger. A
    stopped run goes on where it was; a batch that was cut off is run again and
    changes nothing that it had done."""
    files = (spark.readStream.format("binaryFile").schema(FILES).option("recursiveFileLookup", True)
             .option("maxFilesPerTrigger", files_per_batch).load(inbox).select("path", "modificationTime"))
    (files.writeStream.option("checkpointLocation", os.path.join(root, "checkpoint"))
     .foreachBatch(text_ledger_handler(spark, inbox, root)).trigger(availableNow=True).start().awaitTermination())
    return ingest.read_ledger(spark, os.path.join(root, "ledger"))
