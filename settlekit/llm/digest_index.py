"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, so that each new delivery
is compared with all earlier ones by a merge join that moves only the
delivery's digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions.joins import join_counted
from settlekit.session import stored


class DigestIndex:
    """The digests of all texts delivered so far and the document that stays
    for each. ``table`` is the index's name in the session's catalog; a table
    that exists at ``path`` is opened, else an empty one is made."""

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int):
        self.spark, self.table, self.buckets = spark, table, buckets
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def add(self, docs: DataFrame) -> DataFrame:
        """Add a delivery (doc_id, text) to the index; returns for each of its
        rows doc_id, keep_id (the document that stays), group_size (equal
        texts in this delivery), kept and text_sha256.

        Texts are equal if they are the same without ASCII white space. Of
        equal new texts, the longest stays, then that of the least doc_id; a
        text delivered earlier never replaces the one that stayed then.
        Null counts as empty, a missing doc_id sorts first, and rows that
        repeat a doc_id and text stay or go together."""
        text = F.coalesce(F.col("text"), F.lit(""))
        rows = stored(docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.length(text).alias("size"),
            F.unhex(F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256)).alias("digest")), "digests")
        groups = stored(rows.groupBy("digest").agg(
            F.min(F.struct(-F.col("size"), F.col("doc_id"))).alias("best"), F.count(F.lit(1)).alias("group_size")),
            "digest-groups")
        known = self.spark.table(self.table)
        (groups.join(known.hint("merge"), "digest", "left_anti").select("digest", F.col("best.doc_id").alias("keep_id"))
         .repartition(self.buckets, "digest").sortWithinPartitions("digest").write.insertInto(self.table))
        facts = groups.join(self.spark.table(self.table).hint("merge"), "digest").select("digest", "keep_id", "group_size")
        return join_counted(rows, facts, "digest", "group_size", rows.count()).select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"))
