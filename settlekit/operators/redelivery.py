"""Upsert of re-delivered settlement files into a ledger keyed by line.

Merging a delivery updates the file's matching lines, inserts its new lines
and deletes the lines it no longer has, so it replaces the file's rows. An
applied-arrivals log records which arrival each file reflects; arrivals
already in the log are skipped, so applying the log again changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions.text import money
from settlekit.functions.joins import broadcast_if_small
from settlekit.operators.ledger import detail_lines
from settlekit.session import stored
from settlekit.sources.writers import read_files, read_if_present, write_files

MERGED_COLUMNS = ["source_file", "line_no", "settlement_id", "transaction_type", "order_id", "sku", "amount"]


def merge_arrivals(spark: SparkSession, raw: DataFrame, arrivals: DataFrame, root: str) -> dict[str, str]:
    """Apply pending arrivals (in ``received_at`` order, the latest per file
    winning) to ``root/ledger`` and record them in ``root/applied``."""
    ledger_path, log_path = os.path.join(root, "ledger"), os.path.join(root, "applied")
    pending = arrivals.select("arrival_id", "source_file", "received_at")
    applied = read_if_present(spark, log_path)
    if applied is not None:
        pending = pending.join(applied.select("arrival_id"), "arrival_id", "left_anti")
    pending = stored(pending)
    latest = stored(pending.groupBy("source_file").agg(
        F.max_by("arrival_id", "received_at").alias("arrival_id"), F.max("received_at").alias("received_at")))
    if latest.limit(1).count() == 0:
        return {"ledger": ledger_path, "applied": log_path}
    files = broadcast_if_small(latest.select("source_file"))
    lines = (detail_lines(raw).join(files, "source_file", "left_semi")
             .select("source_file", "line_no", "settlement_id", "transaction_type", "order_id", "sku",
                     money("amount").alias("amount")))
    write_files(lines, latest, ledger_path)
    pending.write.mode("append").parquet(log_path)
    return {"ledger": ledger_path, "applied": log_path}


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    return read_files(spark, path).select(*MERGED_COLUMNS)
