"""Dimension sheets: SKU mapping, cost tables and their problems.

The mapping and cost sheets are exported row by row with a ``row_no``;
when a key repeats, the row with the largest ``row_no`` wins. Keys and
values are stripped of Unicode white space; keys stay case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.functions.text import COST, is_plain_decimal, strip
from settlekit.profiles import Profile, profile as as_profile


def _last_row_wins(df: DataFrame, key: str, *values: str) -> DataFrame:
    """One row per ``key``: the values of its row with the largest ``row_no``."""
    winner = F.max_by(F.struct(*values), "row_no")
    return (df.groupBy(key).agg(winner.alias("w"), F.max("row_no").alias("row_no"))
            .select(key, *[F.col(f"w.{v}").alias(v) for v in values], "row_no"))


def sku_mapping(sku_map: DataFrame) -> DataFrame:
    """Channel SKU → master SKU, last row winning; blank keys skipped.
    The value may be ``''`` or the word ``Shipping``."""
    rows = (sku_map.select(strip("channel_sku").alias("channel_sku"),
                           strip("sku_backup").alias("master_sku"), "row_no")
            .filter(F.col("channel_sku").isNotNull() & (F.col("channel_sku") != "")))
    return _last_row_wins(rows, "channel_sku", "master_sku")


def _cost_columns(sheet: DataFrame):
    """The SKU (column 1) and cost (column 11) of a positional cost sheet."""
    cols = sheet.columns
    return cols[0], cols[10]


def cost_lookup(sheet: DataFrame) -> DataFrame:
    """Cost per SKU from a cost sheet, last row winning. A blank cost is 0;
    any cost that is not a plain decimal is 0 and flagged ``invalid``."""
    sku_col, cost_col = _cost_columns(sheet)
    cost_text = strip(cost_col)
    valid = is_plain_decimal(cost_text)
    blank = F.coalesce(cost_text == "", F.lit(True))
    rows = (sheet.select(strip(sku_col).alias("sku"),
                         F.when(valid, cost_text.try_cast(COST)).otherwise(F.lit(0)).cast(COST).alias("cost"),
                         (~valid & ~blank).alias("invalid"), "row_no")
            .filter(F.col("sku").isNotNull() & (F.col("sku") != "")))
    return _last_row_wins(rows, "sku", "cost", "invalid")


def product_costs(mapping: DataFrame, landed: DataFrame, fallback: DataFrame,
                  prof: Profile | str) -> DataFrame:
    """Unit cost of every mapped master SKU: 0 for shipping, else the landed
    cost (a blank or invalid landed cost counts as 0 and hides the
    fallback), else the fallback cost, else unknown (US null, CA 0)."""
    prof = as_profile(prof)
    skus = mapping.select("master_sku").distinct()
    m = strip("master_sku")
    # All three inputs are sheet-sized, so plain joins: no side is fact data.
    l = landed.select(F.col("sku").alias("m"), F.col("cost").alias("landed"))
    f = fallback.select(F.col("sku").alias("m"), F.col("cost").alias("fb"))
    j = skus.withColumn("m", m).join(l, "m", "left").join(f, "m", "left")
    unknown = F.lit(0).cast(COST) if prof.unknown_cost_is_zero else F.lit(None).cast(COST)
    is_ship = F.lower("m") == "shipping"
    cost = (F.when(is_ship, F.lit(0).cast(COST)).when(F.col("landed").isNotNull(), F.col("landed"))
            .when(F.col("fb").isNotNull(), F.col("fb")).otherwise(unknown))
    source = (F.when(is_ship, "shipping").when(F.col("landed").isNotNull(), "landed")
              .when(F.col("fb").isNotNull(), "fallback").otherwise("none"))
    return j.select("master_sku", cost.cast(COST).alias("product_cost"), source.alias("source"))


def _key_issues(rows: DataFrame, source: str) -> DataFrame:
    """Blank and overwritten keys of one sheet; ``rows`` has key, row_no, raw_value."""
    rows = rows.dropDuplicates(["row_no"])
    blank = (rows.filter(F.col("key").isNull() | (F.col("key") == ""))
             .select(F.lit(source).alias("source"), "row_no", F.lit("blank_key").alias("issue"),
                     F.lit(None).cast("string").alias("key"), "raw_value"))
    keyed = rows.filter(F.col("key").isNotNull() & (F.col("key") != ""))
    last = keyed.groupBy("key").agg(F.max("row_no").alias("last_row"))
    over = (keyed.join(last, "key").filter(F.col("row_no") < F.col("last_row"))
            .select(F.lit(source).alias("source"), "row_no", F.lit("overwritten_key").alias("issue"),
                    "key", "raw_value"))
    return blank.unionByName(over)


def dimension_issues(sku_map: DataFrame, landed: DataFrame, fallback: DataFrame) -> DataFrame:
    """Blank keys, overwritten duplicates and unreadable costs of the
    mapping and cost sheets, one row per (sheet, row, issue)."""
    out = _key_issues(sku_map.select(strip("channel_sku").alias("key"), "row_no",
                                     F.col("sku_backup").alias("raw_value")), "sku_map")
    for name, sheet in (("landed_costs", landed), ("fallback_costs", fallback)):
        sku_col, cost_col = _cost_columns(sheet)
        rows = sheet.select(strip(sku_col).alias("key"), "row_no", F.col(cost_col).alias("raw_value"))
        out = out.unionByName(_key_issues(rows, name))
        cost_text = strip(cost_col)
        bad = (sheet.filter((cost_text != "") & ~is_plain_decimal(cost_text)).dropDuplicates(["row_no"])
               .select(F.lit(name).alias("source"), "row_no", F.lit("invalid_cost").alias("issue"),
                       F.when(strip(sku_col) != "", strip(sku_col)).alias("key"),
                       F.col(cost_col).alias("raw_value")))
        out = out.unionByName(bad)
    return out


def sku_map_conflicts(sku_map: DataFrame) -> DataFrame:
    """Channel SKUs whose mapping rows name two or more distinct master SKUs."""
    rows = (sku_map.select(strip("channel_sku").alias("channel_sku"),
                           strip("sku_backup").alias("value"))
            .filter(F.col("channel_sku").isNotNull() & (F.col("channel_sku") != "")))
    grouped = (rows.groupBy("channel_sku")
               .agg(F.array_sort(F.collect_set("value")).alias("vals"), F.count(F.lit(1)).alias("rows"))
               .filter(F.size("vals") >= 2))
    winners = sku_mapping(sku_map).select("channel_sku", F.col("master_sku").alias("winner"))
    return (grouped.join(winners, "channel_sku", "left")
            .select("channel_sku", F.array_join("vals", "|").alias("values"), "rows", "winner"))
