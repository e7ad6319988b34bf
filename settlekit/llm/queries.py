"""Runnable jobs of the text operators over a folder of tables.

Each takes (spark, folder) and returns a DataFrame. The tokenizer files lie
in the folder that TOKENIZER_DIR names, on every machine."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm import (block_search, chosen_paths, curve_packing, language_fusion, licence_rules, line_dedup, pu_quality,
                           simhash, simple8b, source_mixture, whitening)
from settlekit.llm.common import shuffle_partitions
from settlekit.llm.digest_index import DigestIndex
from settlekit.session import run_folder, stored

END_ID = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 ids along the curve."""
    pieces = curve_packing.pack_along_curve(table(spark, folder, "documents"), tokenizer(), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learnt from four fifths of the labels."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    traits = stored(pu_quality.traits(table(spark, folder, "documents")), "traits")
    good = table(spark, folder, "labels").where((F.col("quality") == 1) & ~held_out).select("doc_id")
    score = pu_quality.score(pu_quality.learn(traits.where(~held_out), good))
    return (traits.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = table(spark, folder, "embeddings")
    return block_search.top_k(vectors, vectors.where("vec_id % 50 = 0"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """All documents added to a new digest index."""
    docs = table(spark, folder, "documents")
    return DigestIndex(spark, f"digests_{uuid.uuid4().hex}", run_folder(spark, "digest-index"), shuffle_partitions(docs)).add(docs)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in all documents."""
    return licence_rules.scan(table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files, then read back."""
    path = run_folder(spark, "token-files")
    simple8b.write_token_files(table(spark, folder, "documents"), path, tokenizer(), END_ID)
    return simple8b.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mixture by source weights takes of every document."""
    mixture = source_mixture.mix(table(spark, folder, "documents"))
    return source_mixture.words_taken(mixture).select("doc_id", "size", "source_size", "target", "taken")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all web pages, with characters learnt from documents."""
    model = language_fusion.learn(table(spark, folder, "documents"))
    pages = language_fusion.page_evidence(table(spark, folder, "pages"))
    return language_fusion.identify(pages, model).withColumnRenamed("id", "page_id")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once lines that others share are gone."""
    kept = line_dedup.drop_shared_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Eight whitened components of all embeddings, whose entries are first
    made whole numbers. ``deviation`` is the exact sum of (n * entry - total of
    its dimension) squared, or null if a long cannot hold it."""
    sound = whitening.usable(table(spark, folder, "embeddings"), "embedding")
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    vectors = stored(sound.select("vec_id", whole.alias("vector")), "whole-vectors")
    totals = vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    totals = F.array(*[F.lit(r["total"]) for r in totals]).cast("array<long>")
    far = F.zip_with(F.col("vector").cast("array<long>"), totals, lambda x, s: F.try_subtract(F.try_multiply(F.col("n"), x), s))
    deviation = F.aggregate(far, F.lit(0).cast("long"), lambda a, x: F.try_add(a, F.try_multiply(x, x)))
    return whitening.whitened_vectors(vectors).select(
        "vec_id", "component", "n", deviation.alias("deviation"), "whitened", "explained", "identity_error")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return chosen_paths.near_duplicates(table(spark, folder, "documents"), 4)
