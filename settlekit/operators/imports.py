"""Accounting import: order details rolled up by master SKU with costs.

The details are read once: one aggregate per (month, master SKU, tax code)
keeps unmapped rows too, and both the product rows and the shipping rows
are derived from that small result. Product costs are a dimension of the
mapping's size and are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from settlekit.functions.joins import lookup
from settlekit.functions.money import money_sum, ratio_or_null, unit_rate
from settlekit.functions.text import COST, MONEY, strip
from settlekit.operators.ordering import number_rows
from settlekit.profiles import Profile, profile as as_profile
from settlekit.session import stored

TOTAL_COST = "decimal(38,8)"
IMPORT_COLUMNS = ["month", "master_sku", "is_shipping", "total_qty", "total_amount", "product_rate",
                  "product_cost", "total_cost"]


def rollup_groups(details: DataFrame, by_tax_code: bool | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Units, amount, shipping and row count per month and master SKU (and
    tax code, for details that carry one, and the columns in ``by``), unmapped
    SKUs kept as a null group. ``tax_code`` is ``''`` when not grouped by it."""
    has_code = "tax_code" in details.columns
    if by_tax_code is None:
        by_tax_code = has_code
    if by_tax_code and not has_code:
        details = details.withColumn("tax_code", F.lit(""))
    keys = [*by, "month", "master_sku"] + (["tax_code"] if by_tax_code else [])
    grouped = (details.groupBy(*keys)
               .agg(F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("total_qty"),
                    money_sum("total_amount").alias("total_amount"),
                    money_sum("total_shipping").alias("total_shipping"),
                    F.count(F.lit(1)).alias("lines")))
    return grouped if by_tax_code else grouped.withColumn("tax_code", F.lit(""))


def sku_rollup(details: DataFrame) -> DataFrame:
    """Per month, master SKU and tax code: units, amount and rows; rows
    without a master SKU are left out, ``''`` is a group."""
    return (rollup_groups(details).filter(F.col("master_sku").isNotNull())
            .select("month", "master_sku", "tax_code", "total_qty", "total_amount", "lines"))


def shipping_totals(groups: DataFrame, by_tax_code: bool, by: tuple[str, ...] = ()) -> DataFrame:
    """Net shipping per month (and tax code, and the columns in ``by``) over
    all detail rows, mapped or not, keeping non-zero totals."""
    keys = [*by, "month", "tax_code"] if by_tax_code else [*by, "month"]
    return (groups.groupBy(*keys)
            .agg(money_sum("total_shipping").alias("total_shipping"), F.sum("lines").alias("lines"))
            .filter(F.col("total_shipping") != 0))


def order_import(details: DataFrame, costs: DataFrame, prof: Profile | str, by: tuple[str, ...] = ()) -> DataFrame:
    """Import rows: one product row per month and master SKU (and tax code
    for Canada) with unit rate and product cost, plus one ``Shipping`` row
    per month (and tax code) whose net shipping is not 0, all of them per
    value of the columns in ``by``. The details are aggregated once; product
    and shipping rows both come from that result."""
    prof = as_profile(prof)
    groups = stored(rollup_groups(details, prof.by_tax_code, by), "import-groups")
    keys = [*by, "month", "master_sku"] + (["tax_code"] if prof.by_tax_code else [])
    products = groups.filter(F.col("master_sku").isNotNull())
    cost_dim = costs.select("master_sku", "product_cost")
    products = lookup(products, cost_dim, "master_sku").select(
        *keys, F.lit(False).alias("is_shipping"), "total_qty", "total_amount",
        unit_rate("total_amount", "total_qty").alias("product_rate"),
        F.col("product_cost").cast(COST).alias("product_cost"),
        (F.col("product_cost") * F.col("total_qty")).cast(TOTAL_COST).alias("total_cost"))
    ship = shipping_totals(groups, prof.by_tax_code, by).select(
        *by, "month", F.lit("Shipping").alias("master_sku"),
        *([F.col("tax_code")] if prof.by_tax_code else []),
        F.lit(True).alias("is_shipping"), F.lit(1).cast("bigint").alias("total_qty"),
        F.col("total_shipping").alias("total_amount"), F.col("total_shipping").alias("product_rate"),
        F.lit(0).cast(COST).alias("product_cost"), F.lit(0).cast(TOTAL_COST).alias("total_cost"))
    cols = [*by, *IMPORT_COLUMNS] + (["tax_code"] if prof.by_tax_code else [])
    return products.select(*cols).unionByName(ship.select(*cols))


def order_import_rows(imports: DataFrame) -> DataFrame:
    """Import rows numbered in sheet order: by month, product rows before the
    shipping rows, then by master SKU and tax code."""
    keys = [c for c in ("master_sku", "tax_code") if c in imports.columns]
    return number_rows(imports, ["month", "is_shipping", *keys])


def import_rows_without_cost(imports: DataFrame) -> DataFrame:
    return (imports.filter(~F.col("is_shipping") & F.col("product_cost").isNull())
            .select("month", "master_sku", "total_qty", "total_amount"))


def product_sales(imports: DataFrame) -> DataFrame:
    """Import product rows summed per (month, master SKU) over tax codes;
    ``total_cost`` is null when any part is unknown."""
    return (imports.filter(~F.col("is_shipping")).groupBy("month", "master_sku")
            .agg(F.sum("total_qty").cast("bigint").alias("total_qty"),
                 money_sum("total_amount").alias("total_amount"),
                 F.when(F.count(F.when(F.col("total_cost").isNull(), 1)) == 0,
                        F.sum("total_cost")).cast(TOTAL_COST).alias("total_cost")))


def gross_margin_by_master_sku(imports: DataFrame) -> DataFrame:
    sales = product_sales(imports)
    margin = (F.col("total_amount") - F.col("total_cost")).cast(TOTAL_COST)
    return sales.select("month", "master_sku", "total_qty", "total_amount", "total_cost",
                        margin.alias("margin"),
                        ratio_or_null(margin, "total_amount").alias("margin_pct"))


def top_master_skus_by_month(imports: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` master SKUs with the highest sales amount."""
    sales = product_sales(imports)
    w = Window.partitionBy("month").orderBy(F.col("total_amount").desc(), F.col("master_sku").asc())
    return (sales.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int").alias("rank"), "master_sku", "total_amount", "total_qty"))


def month_over_month_by_master_sku(imports: DataFrame) -> DataFrame:
    """Per master SKU and month: amount, the previous calendar month's
    amount (null when it has no row there) and the change."""
    sales = stored(product_sales(imports).select("month", "master_sku", "total_amount"), "sales")
    prev = sales.select(
        F.date_format(F.add_months(F.to_date(F.col("month"), "yyyyMM"), 1), "yyyyMM").alias("month"),
        "master_sku", F.col("total_amount").alias("prev_amount"))
    j = sales.join(prev, ["month", "master_sku"], "left")
    change = (F.col("total_amount") - F.col("prev_amount")).cast(MONEY)
    return j.select("month", "master_sku", "total_amount", "prev_amount", change.alias("change"),
                    ratio_or_null(change, "prev_amount").alias("change_pct"))


def refund_rate_by_master_sku(orders: DataFrame, refunds: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per month and master SKU, refunded product amount against ordered."""
    dim = mapping.select(F.col("channel_sku").alias("sku"), "master_sku")
    o = (lookup(orders, dim, "sku").groupBy("month", "master_sku")
         .agg(money_sum("product_amount").alias("ordered")))
    r = (lookup(refunds, dim, "sku").groupBy("month", "master_sku")
         .agg((-money_sum("product_amount")).cast(MONEY).alias("refunded")))
    # Null master SKU is a group of its own, so the keys match null-safely.
    r = r.select(F.col("month").alias("r_month"), F.col("master_sku").alias("r_sku"), "refunded")
    on = (F.col("month") == F.col("r_month")) & F.col("master_sku").eqNullSafe(F.col("r_sku"))
    j = o.join(r, on, "full").select(F.coalesce("month", "r_month").alias("month"),
                                     F.coalesce("master_sku", "r_sku").alias("master_sku"),
                                     "ordered", "refunded")
    ordered = F.coalesce("ordered", F.lit(0)).cast(MONEY)
    refunded = F.coalesce("refunded", F.lit(0)).cast(MONEY)
    return j.select("month", "master_sku", ordered.alias("ordered"), refunded.alias("refunded"),
                    ratio_or_null(refunded, ordered).alias("refund_rate"))


def unmapped_skus(details: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per month and exact ledger SKU, detail rows with no master SKU and
    whether the stripped SKU would have matched the mapping."""
    grouped = (details.filter(F.col("master_sku").isNull()).groupBy("month", "sku")
               .agg(F.count(F.lit(1)).alias("lines"),
                    F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("qty"),
                    money_sum("total_amount").alias("total_amount"),
                    money_sum("total_shipping").alias("total_shipping")))
    keys = mapping.select(F.col("channel_sku").alias("stripped"), F.lit(True).alias("hit"))
    return (lookup(grouped.withColumn("stripped", strip("sku")), keys, "stripped")
            .select("month", "sku", "lines", "qty", "total_amount", "total_shipping",
                    F.coalesce("hit", F.lit(False)).alias("stripped_match")))


def shipping_by_tax_code(details: DataFrame) -> DataFrame:
    """Per month and tax code, net shipping of the detail rows when not 0."""
    groups = rollup_groups(details, True)
    return shipping_totals(groups, True).select("month", "tax_code", "total_shipping",
                                                 F.col("lines").cast("bigint").alias("lines"))
