"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of all tables) and returns the
documents it keeps; the last one returns the pieces of packed sequences. The
output of each is written and read again before the next begins.

Documents are told apart by doc_id and text together, so missing and repeated
ids do no harm. No documents give none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm import curve_packing, language_fusion, line_dedup, simhash, source_mixture
from settlekit.llm.queries import END_ID, table, tokenizer
from settlekit.session import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("key", F.xxhash64("doc_id", "text"))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the corpus has; the collection a document
    comes from stands for its host, its stated language for the markup. A
    missing text is judged by those alone."""
    rows, model = keyed(docs), language_fusion.learn(docs)
    none = F.lit(None).cast("string")
    found = language_fusion.identify(rows.select(
        F.col("key").alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"),
        none.alias("domain"), none.alias("suffix")), model)
    rejected = found.where(F.col("language") == language_fusion.UNKNOWN).select(F.col("id").alias("key")).distinct()
    return rows.join(stored(rejected, "rejected"), "key", "left_anti").select(COLUMNS)


def with_size(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("int")).select(COLUMNS)


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that others share; those left with no text
    at all go."""
    kept = line_dedup.drop_shared_lines(docs, more=("lang", "source"))
    return with_size(kept.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates; of rows that repeat it,
    one as well."""
    rows = keyed(docs)
    found = simhash.near_duplicates(rows.select(F.col("key").alias("doc_id"), "text"), shingle=4, radius=4)
    groups = stored(found.groupBy(F.col("doc_id").alias("key")).agg(
        F.min("component_id").alias("first"), F.count(F.lit(1)).alias("rows")).where("key != first OR rows > 1"), "copies")
    single = rows.join(groups.select("key"), "key", "left_anti")
    repeated = rows.join(groups.where("key = first").select("key"), "key", "left_semi").dropDuplicates(["key"])
    return single.select(COLUMNS).unionByName(repeated.select(COLUMNS))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The passages that a mixture by source weights takes of each document, one
    row for each time that it is taken."""
    return with_size(source_mixture.mixed_documents(docs, more=("lang", "source")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of training sequences, related documents together."""
    return curve_packing.pack_along_curve(docs, tokenizer(), END_ID)


STAGES = [
    ("language identification", known_language),
    ("line de-duplication", own_lines),
    ("near-duplicate removal", one_of_each),
    ("source mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
