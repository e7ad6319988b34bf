"""SKU alias families and master SKU suggestions from the mapping sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from settlekit.functions.joins import broadcast_if_small
from settlekit.functions.money import money_sum
from settlekit.functions.text import strip
from settlekit.operators.components import connected_components
from settlekit.session import stored


def alias_pairs(sku_map: DataFrame) -> DataFrame:
    """Links channel SKU → master SKU of every mapping row whose stripped
    sides are both non-empty, winning or not."""
    return (sku_map.select(strip("channel_sku").alias("a"), strip("sku_backup").alias("b"))
            .filter((F.col("a") != "") & (F.col("b") != "")))


def sku_alias_groups(sku_map: DataFrame) -> DataFrame:
    """Alias families: the SKUs on either side of a mapping row belong
    together, and so do all that are linked through others. A family is named
    by its least SKU."""
    pairs = alias_pairs(sku_map)
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = stored(nodes.join(connected_components(pairs), "node", "left")
                    .select("node", F.coalesce("root", "node").alias("family")), "alias-families")
    sizes = labels.groupBy("family").agg(F.count(F.lit(1)).alias("family_size"))
    return labels.join(sizes, "family").select("node", "family", "family_size")


def named_masters(unmapped: DataFrame, sku_map: DataFrame) -> DataFrame:
    """For each unmapped ``sku`` the master SKU whose product names and channel
    SKUs share most words with it. A word weighs more the fewer master SKUs it
    belongs to. At least two words must match, and a tie gives no answer."""
    words = lambda *cols: F.array_remove(F.array_distinct(F.split(F.upper(F.concat_ws(" ", *cols)), r"[^\p{L}\p{N}]+")), "")
    named = [c for c in ("product_name", "channel_sku") if c in sku_map.columns]
    masters = (sku_map.withColumn("master_sku", strip("sku_backup")).where(F.col("master_sku") != "")
               .select("master_sku", F.explode(words(*named)).alias("word")).distinct())
    total = masters.agg(F.count_distinct("master_sku")).first()[0]
    weights = masters.groupBy("word").agg(F.log(F.lit(total + 1) / F.count(F.lit(1))).alias("weight"))
    commonest = F.row_number().over(Window.partitionBy("sku").orderBy("weight", "word")) == 1
    told = unmapped.select("sku", F.explode(words("sku")).alias("word")).join(weights, "word").withColumn("commonest", commonest)
    # Of two shared words, one is not the SKU's commonest, so the others find
    # every candidate; the commonest word is then looked up for these alone.
    found = (told.where(~F.col("commonest")).join(masters, "word").groupBy("sku", "master_sku")
             .agg(F.sum("weight").alias("rest"), F.count(F.lit(1)).alias("others")))
    also = masters.withColumn("also", F.lit(1))
    shared = (found.join(told.where("commonest").select("sku", "word", "weight"), "sku").join(also, ["master_sku", "word"], "left")
              .withColumn("also", F.coalesce("also", F.lit(0))).where(F.col("others") + F.col("also") >= 2)
              .select("sku", "master_sku", F.round(F.col("rest") + F.col("also") * F.col("weight"), 6).alias("score")))
    best = shared.groupBy("sku").agg(F.max("score").alias("score"))
    return (shared.join(best, ["sku", "score"]).groupBy("sku")
            .agg(F.min("master_sku").alias("named"), F.count(F.lit(1)).alias("ties")).where("ties = 1").drop("ties"))


def master_sku_suggestion(order_details: DataFrame, mapping: DataFrame, sku_map: DataFrame, min_support: int = 1) -> DataFrame:
    """Suggest a master SKU for each ledger SKU without a mapping.

    Learned from the mapping: for every winning row whose master SKU is a
    run of whole ``-``-separated tokens of its channel SKU, the removed
    prefix and suffix form a rule (``CA-`` + m, m + ``-FBA``), weighted by
    how many rows follow it. Each unmapped SKU is stripped, upper-cased and
    cut into every run of whole tokens; a run equal to a known master SKU,
    by an equi-join, is a candidate. The candidate whose affix rule has the
    most support wins, then the longest; an exact match after stripping
    white space ranks first. SKUs without a candidate are compared with the
    words of the product names in ``sku_map``."""
    masters = (mapping.filter(F.col("master_sku") != "")
               .select(F.upper("master_sku").alias("cand_u"), "master_sku").distinct())
    masters = masters.groupBy("cand_u").agg(F.min("master_sku").alias("master_sku"))

    # Rules learned from the mapping itself.
    m = mapping.filter(F.col("master_sku") != "").select(
        F.upper("channel_sku").alias("u"), F.upper("master_sku").alias("mu"))
    pos = F.instr(F.concat(F.lit("-"), F.col("u"), F.lit("-")), F.concat(F.lit("-"), F.col("mu"), F.lit("-")))
    rules = (m.withColumn("p", pos).filter(F.col("p") > 0)
             .select(F.expr("substring(u, 1, p - 1)").alias("prefix"),
                     F.expr("substring(u, p + length(mu))").alias("suffix"))
             .groupBy("prefix", "suffix").agg(F.count(F.lit(1)).alias("support"))
             .filter(F.col("support") >= min_support))

    unmapped = (order_details.filter(F.col("master_sku").isNull()).groupBy("sku")
                .agg(F.count(F.lit(1)).alias("lines"), money_sum("total_amount").alias("total_amount")))
    u = unmapped.withColumn("u", F.upper(strip("sku"))).withColumn("toks", F.split("u", r"[-.]"))
    spans = (u.withColumn("i", F.explode(F.sequence(F.lit(0), F.size("toks") - 1)))
             .withColumn("j", F.explode(F.sequence(F.col("i") + 1, F.size("toks"))))
             .withColumn("cand_u", F.array_join(F.slice("toks", F.col("i") + 1, F.col("j") - F.col("i")), "-"))
             .withColumn("prefix", F.when(F.col("i") > 0,
                                          F.concat(F.array_join(F.slice("toks", 1, F.col("i")), "-"), F.lit("-")))
                         .otherwise(F.lit("")))
             .withColumn("suffix", F.when(F.col("j") < F.size("toks"),
                                          F.concat(F.lit("-"), F.array_join(
                                              F.slice("toks", F.col("j") + 1, F.size("toks") - F.col("j")), "-")))
                         .otherwise(F.lit(""))))
    cands = spans.join(broadcast_if_small(masters), "cand_u").join(
        broadcast_if_small(rules), ["prefix", "suffix"], "left")
    exact = (F.col("prefix") == "") & (F.col("suffix") == "")
    cands = cands.withColumn("support", F.coalesce("support", F.lit(0))).withColumn(
        "method", F.when(exact, "normalised").when(F.col("support") > 0, "affix_rule").otherwise("token_run"))
    w = Window.partitionBy("sku").orderBy(exact.desc(), F.col("support").desc(),
                                          F.length("cand_u").desc(), F.col("master_sku"))
    best = cands.withColumn("r", F.row_number().over(w)).filter(F.col("r") == 1)
    method = F.coalesce("method", F.when(F.col("named").isNotNull(), "product_name"), F.lit("none"))
    return (unmapped.join(best.select("sku", "master_sku", "method", "support"), "sku", "left")
            .join(named_masters(unmapped, sku_map), "sku", "left")
            .select("sku", F.coalesce("master_sku", "named").alias("suggested_master_sku"), method.alias("method"),
                    F.coalesce("support", F.lit(0)).cast("bigint").alias("rule_support"),
                    "lines", "total_amount"))
