"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.functions.joins import join_counted
from settlekit.session import stored


def _star(links: DataFrame, total: int, large: bool) -> DataFrame:
    """One step of the alternation. Every node finds its least neighbour; in
    a large step it links its greater neighbours there, in a small step its
    lesser ones and itself."""
    pairs = links.select(F.col("node").alias("u"), F.col("root").alias("v"))
    if large:
        pairs = pairs.unionByName(links.select(F.col("root").alias("u"), F.col("node").alias("v")))
    best = pairs.groupBy("u").agg(F.min("v").alias("least"), F.count(F.lit(1)).alias("links"))
    best = best.withColumn("least", F.least("u", "least"))
    if large:
        best = stored(best, "least-neighbours")
    met = join_counted(pairs, best, "u", "links", total)
    out = met.where(F.col("v") > F.col("u") if large else F.col("v") != F.col("least")).select(
        F.col("v").alias("node"), F.col("least").alias("root"))
    if not large:
        out = out.unionByName(best.select(F.col("u").alias("node"), F.col("least").alias("root")))
    return stored(out.distinct(), "components")


def _settled(links: DataFrame) -> bool:
    """Whether every component is a star: each node has one root, which has
    none itself."""
    ends = links.select(F.col("node").alias("v"), F.lit(1).alias("roots"), F.lit(0).alias("nodes")).unionByName(
        links.select(F.col("root").alias("v"), F.lit(0).alias("roots"), F.lit(1).alias("nodes")))
    found = ends.groupBy("v").agg(F.sum("roots").alias("roots"), F.max("nodes").alias("nodes"))
    return not found.where("roots + nodes > 1 AND roots > 0").agg(F.count(F.lit(1))).first()[0]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots, where the root is the
    least node of the component. ``links`` has two columns of one type with
    no nulls, in any order and direction.

    Alternates large-star and small-star steps until every component is a
    star. Rounds grow with the logarithm of the longest chain; there is no
    limit on them, and a node with very many links is not gathered anywhere."""
    a, b = (F.col(c) for c in links.columns)
    now = stored(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(),
                 "components")
    while not _settled(now):
        total = now.count()
        now = _star(_star(now, total, large=True), total, large=False)
    return now
