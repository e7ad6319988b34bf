"""Input tables of the settlement jobs.

``Tables`` opens the Parquet tables the jobs read (one ``<name>.parquet``
per table under a root folder) lazily and checks their columns, so a
malformed export fails at plan time rather than producing wrong numbers.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# The 24 columns of a settlement report, ``-`` written ``_``, in report order.
REPORT_COLUMNS = (
    "settlement_id", "settlement_start_date", "settlement_end_date", "deposit_date",
    "total_amount", "currency", "transaction_type", "order_id", "merchant_order_id",
    "adjustment_id", "shipment_id", "marketplace_name", "amount_type",
    "amount_description", "amount", "fulfillment_id", "posted_date", "posted_date_time",
    "order_item_code", "merchant_order_item_id", "merchant_adjustment_item_id", "sku",
    "quantity_purchased", "promotion_id",
)
LEDGER_COLUMNS = REPORT_COLUMNS + ("source_file", "line_no")

# Raw settlement lines as delivered: every report column as text except the
# settlement id, plus the delivered file and the line's number in it.
RAW_LINE_SCHEMA = ", ".join(
    [f"{c} {'bigint' if c == 'settlement_id' else 'string'}" for c in REPORT_COLUMNS]
    + ["source_file string", "line_no bigint"])

REQUIRED = {
    "settlement_lines": LEDGER_COLUMNS,
    "sku_map": ("channel_sku", "sku_backup", "row_no"),
    "tax_report": ("order_id", "jurisdiction_level", "jurisdiction_name", "row_no"),
    "file_arrivals": ("arrival_id", "source_file", "settlement_id", "received_at", "attempt"),
    "late_settlement_lines": (*LEDGER_COLUMNS, "received_at"),
    "purchase_lots": ("lot_no", "sku", "received_on", "quantity", "unit_cost", "currency"),
    "exchange_rates": ("rate_date", "currency", "usd_rate", "row_no"),
}
# Cost sheets are read by position: column 1 is the SKU, column 11 the cost.
COST_SHEETS = ("landed_costs", "fallback_costs")


class MissingColumns(ValueError):
    pass


def snake_case(df: DataFrame) -> DataFrame:
    """Headers of an exported sheet stripped, lowered, with ``_`` for spaces."""
    return df.toDF(*[re.sub(r"\s+", "_", c.strip()).lower() for c in df.columns])


def require_columns(df: DataFrame, columns, what: str) -> DataFrame:
    present = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in present]
    if missing:
        raise MissingColumns(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def checked(name: str, df: DataFrame) -> DataFrame:
    """The input table ``name`` with the headers and columns that jobs rely
    on; a missing one is an error."""
    if name == "tax_report":
        df = snake_case(df)
    if name in REQUIRED:
        require_columns(df, REQUIRED[name], name)
    width = len([c for c in df.columns if c != "row_no"])
    if name in COST_SHEETS and width < 11:
        raise MissingColumns(f"{name} needs at least 11 columns, has {width}")
    return df


@dataclass
class Tables:
    """Lazily opened input tables under ``root``."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict)

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = checked(name, self.spark.read.parquet(self.path(name)))
        return self._cache[name]

    def replaced(self, **tables: DataFrame) -> Tables:
        """The same tables, but for those given."""
        return Tables(self.spark, self.root, self._cache | tables)

    @property
    def settlement_lines(self) -> DataFrame:
        return self.table("settlement_lines")

    @property
    def sku_map(self) -> DataFrame:
        return self.table("sku_map")

    @property
    def landed_costs(self) -> DataFrame:
        return self.table("landed_costs")

    @property
    def fallback_costs(self) -> DataFrame:
        return self.table("fallback_costs")

    @property
    def tax_report(self) -> DataFrame:
        return self.table("tax_report")

    @property
    def file_arrivals(self) -> DataFrame:
        return self.table("file_arrivals")


def open_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)
