"""Planning of purchases and promotions from what was sold."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.functions.joins import lookup
from settlekit.operators.imports import sku_rollup
from settlekit.session import stored


def sku_demand_forecast(details: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Next month's units per master SKU, by simple exponential smoothing over
    its months from the first with a sale to the last of all; months without a
    row count 0 units. ``details`` are a profile's order details.

    The smoothing folds over an array with one entry per month."""
    months = sku_rollup(details).groupBy("master_sku", "month").agg(F.sum("total_qty").alias("units"))
    first_day = F.to_date("month", "yyyyMM")
    number = (F.year(first_day) * 12 + F.month(first_day)).cast("int")
    sold = stored(months.withColumn("number", number), "monthly-units")
    last = sold.agg(F.max("number")).first()[0]
    if last is None:
        last = 0
    series = sold.groupBy("master_sku").agg(F.min("number").alias("first"), F.map_from_entries(
        F.collect_list(F.struct("number", "units"))).alias("sold"))
    units = lambda n: F.coalesce(F.try_element_at("sold", n), F.lit(0)).cast("double")
    level = F.aggregate(F.sequence("first", F.lit(last)), F.lit(None).cast("double"),
                        lambda level, n: F.when(level.isNull(), units(n)).otherwise(units(n) * alpha + level * (1 - alpha)))
    return series.select("master_sku", F.lit(f"{last // 12:04d}{last % 12 + 1:02d}").alias("month"),
                         (F.lit(last + 1) - F.col("first")).cast("bigint").alias("months"), level.alias("forecast_units"))


def skus_bought_together(sales: DataFrame, mapping: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Sets of two or more master SKUs that at least two orders, and at least
    ``min_share`` of all orders with several master SKUs, have in common.
    ``sales`` has order_id and sku of every order line of both accounts."""
    dim = mapping.where("master_sku != ''").select(F.col("channel_sku").alias("sku"), "master_sku")
    known = lookup(sales.distinct(), dim, "sku").where(F.col("master_sku").isNotNull())
    baskets = stored(known.groupBy("order_id").agg(F.collect_set("master_sku").alias("items")).where(F.size("items") > 1), "baskets")
    orders = baskets.count()
    least = max(2, math.ceil(Fraction(str(min_share)) * orders))
    # Half an order less, so that rounding cannot ask for one more.
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(1, orders))).fit(baskets).freqItemsets
    return found.where((F.size("items") > 1) & (F.col("freq") >= least)).select(
        F.array_sort("items").alias("master_skus"), F.col("freq").alias("orders"), (F.col("freq") / max(1, orders)).alias("share"))
