"""Canadian tax report: province per order, tax codes and tax checks."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.functions.money import money_sum, tax_code
from settlekit.functions.text import MONEY, decimal_or_null, strip
from settlekit.sources.tables import MissingColumns

TAX_REPORT_REQUIRED = ("order_id", "jurisdiction_level", "jurisdiction_name")


def normalise_header(name: str) -> str:
    """Strip a header and turn inner white space into ``_``."""
    return re.sub(r"\s+", "_", name.strip())


def read_tax_report(report: DataFrame) -> DataFrame:
    """The tax report with normalised headers; fails when ``order_id``,
    ``jurisdiction_level`` or ``jurisdiction_name`` is missing. Headers are
    compared ignoring case and renamed to lower case; values pass through."""
    renamed = [normalise_header(c) for c in report.columns]
    lowered = [c.lower() for c in renamed]
    missing = [c for c in TAX_REPORT_REQUIRED if c not in lowered]
    if missing:
        raise MissingColumns(f"tax report lacks required columns: {', '.join(missing)}")
    return report.toDF(*lowered)


def state_tax_rows(report: DataFrame) -> DataFrame:
    """Province-level rows: ``jurisdiction_level`` exactly ``State``."""
    return read_tax_report(report).filter(F.col("jurisdiction_level") == "State")


def order_jurisdictions(report: DataFrame) -> DataFrame:
    """One ship-to province per order: the stripped name of its last State row."""
    rows = (state_tax_rows(report)
            .select(strip("order_id").alias("order_id"), strip("jurisdiction_name").alias("jurisdiction"),
                    "row_no")
            .filter((F.col("order_id") != "") & (F.col("jurisdiction") != "")))
    return (rows.groupBy("order_id")
            .agg(F.max_by("jurisdiction", "row_no").alias("jurisdiction"), F.max("row_no").alias("row_no")))


def order_tax_codes(report: DataFrame) -> DataFrame:
    return order_jurisdictions(report).select("order_id", "jurisdiction", tax_code("jurisdiction").alias("tax_code"))


def conflicting_jurisdictions(report: DataFrame) -> DataFrame:
    """Orders whose State rows name two or more provinces (case-insensitive)."""
    rows = (state_tax_rows(report)
            .select(strip("order_id").alias("order_id"), F.upper(strip("jurisdiction_name")).alias("name"))
            .filter((F.col("order_id") != "") & (F.col("name") != "")))
    names = (rows.groupBy("order_id").agg(F.array_sort(F.collect_set("name")).alias("names"))
             .filter(F.size("names") >= 2))
    chosen = order_jurisdictions(report).select("order_id", F.col("jurisdiction").alias("chosen"))
    return names.join(chosen, "order_id", "left").select(
        "order_id", F.array_join("names", "|").alias("names"), "chosen")


def ca_orders_without_jurisdiction(details: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Canadian detail rows with a blank tax code and why it is blank."""
    known = jurisdictions.select("order_id", F.lit(True).alias("known"))
    blank = details.filter(F.col("tax_code") == "")
    return (blank.join(known, "order_id", "left")
            .select("source_file", "month", "order_id", "shipment_id", "sku",
                    F.when(F.col("known").isNull(), "no_report_row").otherwise("unmapped_name").alias("reason"),
                    F.col("tax_location").alias("jurisdiction"), "total_amount", "total_shipping"))


def ca_tax_by_code(details: DataFrame) -> DataFrame:
    """Per month and tax code, taxable amount and tax collected."""
    taxable = F.col("product_amount") + F.col("shipping") + F.col("giftwrap")
    return (details.groupBy("month", "tax_code")
            .agg(money_sum(taxable).alias("taxable"), money_sum("product_tax").alias("product_tax"),
                 money_sum("shipping_tax").alias("shipping_tax"),
                 money_sum("giftwrap_tax").alias("giftwrap_tax"), F.count(F.lit(1)).alias("lines")))


def tax_report_vs_ledger(report: DataFrame, ca_amounts: DataFrame) -> DataFrame:
    """Per order, tax in the report against tax settled in the ledger."""
    reported = (read_tax_report(report).dropDuplicates(["row_no"]).groupBy("order_id")
                .agg(money_sum(F.coalesce(decimal_or_null("tax_amount", MONEY), F.lit(0)))
                     .alias("reported_tax")))
    settled = (ca_amounts.groupBy("order_id")
               .agg(money_sum(F.col("product_tax") + F.col("shipping_tax")).alias("settled_tax")))
    return (reported.join(settled, "order_id", "full")
            .select("order_id", "reported_tax", "settled_tax",
                    (F.col("settled_tax") - F.col("reported_tax")).cast(MONEY).alias("difference")))
