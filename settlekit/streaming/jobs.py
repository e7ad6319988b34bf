"""Streaming jobs over delivered settlement files (see ``deliveries``).

Each ``*_handler`` returns the micro-batch function of one job; each
``run_*`` processes every delivery present in the inbox and returns the
job's current result table. All state lives in tables under ``root`` and
in the stream checkpoint, so a job can be stopped and restarted freely.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from settlekit.sources.writers import read_files, write_files
from settlekit.operators import dimensions, ingest, ledger, orders, summaries
from settlekit.streaming.deliveries import LineStore, run_until_caught_up


# Deliveries taken in together. Each batch has a fixed cost of many small steps,
# so a backlog is worked off in few of them; the bound keeps a batch's size, and
# what is done again after a stop, independent of the backlog.
FILES_PER_BATCH = 500


def _paths(root: str) -> dict[str, str]:
    names = ("lines", "ledger", "quarantine", "summary_parts", "reconcile_parts",
             "details", "checkpoint")
    return {n: os.path.join(root, n) for n in names}


def ledger_load_handler(spark: SparkSession, root: str):
    """Keep the typed ledger and the quarantine current."""
    p = _paths(root)
    store = LineStore(p["lines"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        content = store.current(spark, batch)
        write_files(ingest.typed_ledger(content), content, p["ledger"], ("month",))
        write_files(ledger.quarantine_bad_lines(content), content, p["quarantine"])
        store.replace(content)
    return handle


def monthly_summary_handler(spark: SparkSession, root: str, prof="US"):
    """Keep each file's part of the monthly summary current."""
    p = _paths(root)
    store = LineStore(p["lines"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        content = store.current(spark, batch)
        cells = summaries.summary_cells(content, prof, by=("source_file",))
        write_files(cells, content, p["summary_parts"])
        store.replace(content)
    return handle


def reconciliation_handler(spark: SparkSession, root: str):
    """Keep per-file reconciliation parts current."""
    p = _paths(root)
    store = LineStore(p["lines"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        content = store.current(spark, batch)
        write_files(ledger.reconcile_parts(content), content, p["reconcile_parts"])
        store.replace(content)
    return handle


def details_upsert_handler(spark: SparkSession, root: str, sku_map: DataFrame):
    """Keep the US order details current, replacing the touched files' rows."""
    p = _paths(root)
    store = LineStore(p["lines"])
    mapping = dimensions.sku_mapping(sku_map)

    def handle(batch: DataFrame, batch_id: int) -> None:
        content = store.current(spark, batch)
        write_files(orders.order_details(content, mapping, "US"), content, p["details"])
        store.replace(content)
    return handle


def run_ledger_load(spark: SparkSession, inbox: str, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    run_until_caught_up(spark, inbox, _paths(root)["checkpoint"], ledger_load_handler(spark, root),
                        files_per_batch)
    return ingest.read_ledger(spark, _paths(root)["ledger"])


def run_monthly_summary(spark: SparkSession, inbox: str, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    run_until_caught_up(spark, inbox, _paths(root)["checkpoint"], monthly_summary_handler(spark, root),
                        files_per_batch)
    return summaries.with_margins(read_files(spark, _paths(root)["summary_parts"]))


def run_reconciliation(spark: SparkSession, inbox: str, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    run_until_caught_up(spark, inbox, _paths(root)["checkpoint"], reconciliation_handler(spark, root),
                        files_per_batch)
    return ledger.reconcile_from_parts(read_files(spark, _paths(root)["reconcile_parts"]))


def run_details_upsert(spark: SparkSession, inbox: str, root: str, sku_map: DataFrame,
                       files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    run_until_caught_up(spark, inbox, _paths(root)["checkpoint"], details_upsert_handler(spark, root, sku_map),
                        files_per_batch)
    return read_files(spark, _paths(root)["details"]).select(
        "source_file", "month", "order_id", "shipment_id", "sku", "total_amount", "total_shipping",
        "qty", "master_sku")

