"""Removal of lines that many documents share.

Lines are hashed where the documents lie. The hashes, range-partitioned and
sorted by document, show which documents hold a line first; each document gets
back only a compressed bitmap of the lines it keeps."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from pyspark.sql.window import Window
from xxhash import xxh3_128_digest

from settlekit.functions.joins import HOT_SHARE
from settlekit.llm.common import shuffle_partitions, texts, with_null_ids
from settlekit.session import stored

# Hashes looked at to find very common lines.
SAMPLE = 1 << 20

LINES = "line binary, doc_id long, version long, at array<int>"


def long_enough(line: bytes, length: int) -> bool:
    """Whether a UTF-8 line has at least ``length`` code points."""
    return len(line) >= length and (len(line) >= 4 * length or len(line.decode()) >= length)


def line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    """Each distinct line of each document with the places where it stands.
    White space around a line and the case of A to Z do not count."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for doc, version, text in zip(b["doc_id"], b["version"], b["text"]):
                places: dict[bytes, list[int]] = {}
                for i, line in enumerate(text.split(b"\n")):
                    line = line.strip().lower()
                    if long_enough(line, min_length):
                        places.setdefault(xxh3_128_digest(line), []).append(i)
                rows += [(line, doc, version, at) for line, at in places.items()]
            yield pd.DataFrame(rows, columns=["line", "doc_id", "version", "at"])

    return docs.mapInPandas(run, LINES)


def lost_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """The places that a document loses: those of lines that at least
    ``min_docs`` documents hold, unless its doc_id is the largest of them.

    Very common lines are counted apart, combined before any shuffle, and
    their facts broadcast; all others are streamed in order."""
    total = lines.count()
    share = min(1.0, SAMPLE / max(1, total))
    seen = lines if share == 1 else lines.where(F.rand(7) < share)
    common = stored(seen.groupBy("line").count().where(F.col("count") >= max(2, total * share * HOT_SHARE))
                    .select("line"), "common-lines")
    hot = lines.join(F.broadcast(common), "line", "left_semi")
    facts = hot.groupBy("line").agg(F.max("doc_id").alias("keeper"), F.count_distinct("doc_id").alias("docs"))
    lost = hot.join(F.broadcast(facts.where(F.col("docs") >= min_docs)), "line").where(F.col("doc_id") < F.col("keeper"))

    line = Window.partitionBy("line")
    rank = F.dense_rank().over(line.orderBy(F.desc("doc_id")))
    streamed = (lines.join(F.broadcast(common), "line", "left_anti")
                .repartitionByRange(shuffle_partitions(lines), "line")
                .withColumn("rank", rank).withColumn("docs", F.max("rank").over(line))
                .where((F.col("rank") > 1) & (F.col("docs") >= min_docs)))
    return lost.select("doc_id", "version", "at").unionByName(streamed.select("doc_id", "version", "at"))


@F.pandas_udf(BinaryType())
def keep_bitmap(n_lines: pd.Series, lost: pd.Series) -> pd.Series:
    def one(n: int, places: np.ndarray) -> bytes:
        keep = np.ones(-(-n // 8) * 8, np.uint8)
        keep[places] = 0
        return zlib.compress(np.packbits(keep).tobytes(), 1)

    return pd.Series([one(n, p) for n, p in zip(n_lines, lost)], dtype=object)


def versions(docs: DataFrame, *more: str) -> DataFrame:
    """Documents with a hash of their text, which tells rows apart that share
    a doc_id."""
    return texts(docs, *more).withColumn("version", F.xxhash64("text"))


def line_bitmaps(docs: DataFrame, min_length: int = 20, min_docs: int = 3) -> DataFrame:
    """For each document that loses lines: doc_id, version (a hash of the
    text), n_dropped and ``keep``, a compressed bitmap with a 0 for every line
    that goes; lines beyond its end stay. Documents that keep all their lines
    have no row.

    A line counts from ``min_length`` code points on. Rows that share a
    doc_id count as one document when lines are counted, and each distinct
    text of theirs has its own bitmap."""
    rows = versions(docs)
    lines = stored(line_hashes(rows, min_length), "line-hashes")
    lost = (lost_lines(lines, min_docs).groupBy("doc_id", "version")
            .agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("lost")))
    last = F.array_max("lost") + 1  # lines after it stay
    return lost.select("doc_id", "version", F.size("lost").cast("long").alias("n_dropped"),
                       keep_bitmap(last, "lost").alias("keep"))


def kept_lines(text: bytes, bitmap: bytes) -> bytes:
    lines = text.split(b"\n")
    keep = np.ones(len(lines), np.uint8)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:len(lines)]
    keep[:len(bits)] = bits
    return b"\n".join(compress(lines, keep))


def drop_shared_lines(docs: DataFrame, min_length: int = 20, min_docs: int = 3, more: tuple[str, ...] = ()) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with the lines that it keeps as
    ``text``, n_lines before and n_dropped, and the columns named in ``more``.

    A null or empty text is one empty line. A missing doc_id counts as the
    smallest of all; an empty table gives an empty one."""
    # Stored, so that no task runs the Python of both steps at once.
    bitmaps = stored(line_bitmaps(docs, min_length, min_docs), "keep-bitmaps")
    rows = versions(docs, *more).join(bitmaps, ["doc_id", "version"], "left")

    @F.pandas_udf("binary")
    def kept(text: pd.Series, keep: pd.Series) -> pd.Series:
        return pd.Series([None if k is None else kept_lines(t, k) for t, k in zip(text, keep)], dtype=object)

    n_lines = F.length("text") - F.length(F.regexp_replace(F.col("text").cast("string"), "\n", "").cast("binary")) + 1
    return with_null_ids(rows.select(
        "doc_id", n_lines.cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.coalesce(kept(F.when(F.col("keep").isNotNull(), F.col("text")), "keep"), "text").cast("string").alias("text"),
        *more))
