"""Ingestion of delivered settlement files into a typed ledger table.

``typed_ledger`` is the clean table every report can start from: one row
per valid detail line, amounts as decimals, dates parsed in the file's own
format. ``ingest`` writes it partitioned by month, together with the control
rows and the quarantined lines; a re-delivered file replaces all that it had
before, so ingesting twice changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.functions.dates import date_in_file_format, month_of
from settlekit.functions.text import money, whole_number
from settlekit.operators.ledger import LINE_COLUMNS, detail_lines, line_failure, quarantine_bad_lines, settlement_control_rows
from settlekit.sources.tables import LEDGER_COLUMNS, require_columns
from settlekit.sources.writers import read_files, write_files

LEDGER_TABLE_COLUMNS = ["source_file", "line_no", "settlement_id", "transaction_type", "order_id",
                        "shipment_id", "sku", "marketplace_name", "amount_type", "amount_description",
                        "amount", "quantity_purchased", "posted_date", "month", "promotion_id"]


def typed_ledger(raw: DataFrame) -> DataFrame:
    """Valid detail lines, typed; control rows and invalid lines left out."""
    require_columns(raw, LEDGER_COLUMNS, "settlement lines")
    posted = date_in_file_format("posted_date", "source_file")
    return (detail_lines(raw, line_failure().isNull(), LINE_COLUMNS + ["promotion_id"])
            .withColumn("amount", money("amount"))
            .withColumn("quantity_purchased", whole_number("quantity_purchased"))
            .withColumn("posted_date", posted)
            .withColumn("month", month_of("posted_date"))
            .select(*LEDGER_TABLE_COLUMNS))


def ingest(raw: DataFrame, root: str) -> dict[str, str]:
    """Write ``ledger`` (by month), ``control`` and ``quarantine`` tables under
    ``root``; returns their paths. ``raw`` holds whole files, each of which
    replaces its earlier delivery in all three."""
    paths = {name: os.path.join(root, name) for name in ("ledger", "control", "quarantine")}
    write_files(typed_ledger(raw), raw, paths["ledger"], ("month",))
    write_files(settlement_control_rows(raw), raw, paths["control"])
    write_files(quarantine_bad_lines(raw), raw, paths["quarantine"])
    return paths


def read_ledger(spark, path: str) -> DataFrame:
    """The ledger table as written by ``ingest``, columns in ledger order.
    Partition values are read back as text, as written."""
    df = read_files(spark, path)
    return df.withColumn("month", F.col("month").cast("string")).select(*LEDGER_TABLE_COLUMNS)
