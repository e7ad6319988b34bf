"""Mixing sources to target weights.

The words of each source are laid end to end and cut into blocks of one
length. Every output shard draws how many blocks it takes from each source; a
source deals its blocks out by a pseudorandom permutation, so each is used
once before any is used again."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from settlekit.llm.common import ranges, shuffle_partitions, texts, with_null_ids
from settlekit.session import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 128
CHUNK = 1 << 20
SEED = 17


def targets(sizes: np.ndarray, weights: np.ndarray, most: float) -> np.ndarray:
    """Shares of the total size by weight. No source gets more than ``most``
    times its size; what is over goes to the others by weight."""
    sizes = sizes.astype(np.float64)
    out, free = np.zeros(len(sizes)), sizes > 0
    left = sizes.sum()
    while free.any():
        share = np.where(free, left * weights / weights[free].sum(), 0)
        full = free & (share > most * sizes)
        if not full.any():
            return out + share
        out[full] = most * sizes[full]
        left -= out[full].sum()
        free &= ~full
    return out


def permuted(at: np.ndarray, size: int, key: list[int]) -> np.ndarray:
    """Where a pseudorandom permutation of range(size) puts ``at``: a Feistel
    network over the next power of four, walked until it lands inside."""
    half = np.uint64(max(1, -(-max(size - 1, 1).bit_length() // 2)))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.SeedSequence([SEED, *key]).generate_state(4, np.uint64) | np.uint64(1)
    out, todo = at.astype(np.uint64), np.arange(len(at))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * k
            left, right = right, left ^ ((mixed >> np.uint64(33)) & low)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def laid_out(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Documents with ``at``, the words of their source before them, where
    each source's documents lie in a pseudorandom order. ``sources`` has the
    number and ``base``, the words of all sources before it, of each source."""
    rows = rows.join(F.broadcast(sources), rows["source"].eqNullSafe(sources["name"])).select(
        "doc_id", "version", "size", "number", "base",
        (F.shiftleft(F.col("number"), 40) + F.shiftrightunsigned(F.xxhash64("doc_id"), 24)).alias("key"))
    plan = ranges(rows, "key", F.col("size"))
    before = plan.before

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at = None
        for b in batches:
            if len(b):
                at = int(before[b["part"].iat[0]]) if at is None else at
                ends = at + b["size"].cumsum()
                b["at"], at = ends - b["size"] - b["base"], int(ends.iat[-1])
                yield b[["doc_id", "version", "number", "size", "at"]]

    return (rows.withColumn("part", plan.of("key")).repartitionById(plan.count, "part")
            .sortWithinPartitions("key", "doc_id", "version").drop("key")
            .mapInPandas(run, "doc_id long, version long, number long, size long, at long"))


def drawn_blocks(spark: SparkSession, sizes: np.ndarray, wanted: np.ndarray, shards: int) -> DataFrame:
    """The blocks (source number, block) that each shard holds. A source's
    blocks fall to the shards by a multinomial draw whose total meets its
    target; its permutation changes each time all its blocks are used."""
    blocks = -(-sizes // BLOCK)
    total = np.rint(wanted * blocks / np.maximum(sizes, 1)).astype(np.int64)
    rng = np.random.default_rng(SEED)
    rows = []
    for number in np.flatnonzero(total):
        counts = rng.multinomial(total[number], np.full(shards, 1 / shards))
        firsts = np.cumsum(counts) - counts
        rows += [(s, int(number), int(blocks[number]), int(firsts[s]), int(counts[s])) for s in np.flatnonzero(counts).tolist()]
    draws = spark.createDataFrame(rows, "shard long, number long, blocks long, first long, count long")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples(index=False):
                for lo in range(r.first, r.first + r.count, CHUNK):
                    draw = np.arange(lo, min(lo + CHUNK, r.first + r.count))
                    turn, at = np.divmod(draw, r.blocks)
                    block = np.concatenate([permuted(at[turn == t], r.blocks, [r.number, int(t)]) for t in np.unique(turn)])
                    yield pd.DataFrame({"shard": r.shard, "number": r.number, "draw": draw, "block": block})

    return draws.repartition(shuffle_partitions(draws), "shard", "number").mapInPandas(
        run, "shard long, number long, draw long, block long")


@dataclass(frozen=True)
class Mixture:
    """``documents``: doc_id, version (a hash of the text), size, source_size,
    target, and the key (number, at). ``passages``: one row per part of a
    document in a drawn block: shard, place (the order within a shard), the
    document's key, first (word) and words."""

    documents: DataFrame
    passages: DataFrame


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3, shards: int | None = None) -> Mixture:
    """Mix ``docs`` (doc_id, text, source) to as many words as they hold.

    Sources by code point, null last, weigh ``weights`` in turn. No document
    is used more than ``most`` times, a whole number. Documents without words
    are never drawn; repeated rows are drawn each on their own. The driver
    holds one row per source and the draws per source and shard."""
    rows = stored(texts(docs, "source").select("doc_id", "source", F.xxhash64("text").alias("version"), F.regexp_count(
        F.col("text").cast("string"), F.lit(WORD)).cast("long").alias("size")), "document-sizes")
    found = sorted(((r["source"], r["n"]) for r in rows.groupBy("source").agg(F.sum("size").alias("n")).collect()),
                   key=lambda r: (r[0] is None, r[0]))
    sizes = np.array([n for _, n in found], np.int64)
    wanted = targets(sizes, np.resize(np.array(weights, float), len(sizes)), most)
    base = np.cumsum(sizes) - sizes
    sources = rows.sparkSession.createDataFrame(
        [(s, i, int(base[i]), int(n), float(wanted[i])) for i, (s, n) in enumerate(found)],
        "name string, number long, base long, source_size long, target double")
    laid = stored(laid_out(rows, sources.select("name", "number", "base")), "laid-out")
    blocks = F.explode(F.sequence(F.expr(f"at div {BLOCK}"), F.expr(f"(at + size - 1) div {BLOCK}"))).alias("block")
    parts = laid.where("size > 0").select("number", "at", "size", blocks)
    drawn = drawn_blocks(rows.sparkSession, sizes, wanted, shards or shuffle_partitions(rows))
    first = F.greatest(F.col("block") * BLOCK - F.col("at"), F.lit(0))
    # Spark cannot tell how many blocks are drawn, so the join is named: both
    # sides grow with the documents.
    passages = drawn.hint("merge").join(parts, ["number", "block"]).select(
        "shard", F.xxhash64("number", "draw").alias("place"), "number", "at", first.alias("first"),
        (F.least((F.col("block") + 1) * BLOCK - F.col("at"), "size") - first).alias("words"))
    return Mixture(laid.join(F.broadcast(sources.select("number", "source_size", "target")), "number"), passages)


def words_taken(mixture: Mixture) -> DataFrame:
    """The documents of a mixture with ``taken``, the words it takes of each,
    repeats counted."""
    taken = mixture.passages.groupBy("number", "at").agg(F.sum("words").alias("taken"))
    worded = F.col("size") > 0
    docs = mixture.documents
    full = docs.where(worded).join(taken, ["number", "at"], "left")
    return with_null_ids(full.unionByName(docs.where(~worded).withColumn("taken", F.lit(None).cast("long")))
                         .withColumn("taken", F.coalesce("taken", F.lit(0))))


def taken_texts(text: str, size: int, spans: list[tuple[int, int]]) -> list[str]:
    """The passages of ``text`` that a mixture takes, given the first word and
    length of each, in text order. What is taken again makes a further text."""
    times, first_of = Counter(first for first, _ in spans), dict(spans)
    places = None
    out = []
    for turn in range(1, max(times.values()) + 1):
        passages: list[list[int]] = []
        for first in sorted(f for f, n in times.items() if n >= turn):
            if passages and passages[-1][1] == first:
                passages[-1][1] += first_of[first]
            else:
                passages.append([first, first + first_of[first]])
        if passages == [[0, size]]:
            out.append(text)
            continue
        places = places or [m.span() for m in re.finditer(WORD, text)]
        out.append("\n".join(text[places[a][0]:places[b - 1][1]] for a, b in passages))
    return out


def mixed_documents(docs: DataFrame, more: tuple[str, ...] = (), **options) -> DataFrame:
    """The mixture as documents: one row for each time that a document is drawn,
    with the passages taken as ``text``, and the columns named in ``more``.
    ``options`` are those of ``mix``."""
    mixture = mix(docs, **options)
    keys = mixture.documents.select("number", "at", "doc_id", "version", "size").where("size > 0")
    spans = mixture.passages.join(keys, ["number", "at"]).groupBy("doc_id", "version").agg(
        F.first("size").alias("size"), F.collect_list(F.struct("first", "words")).alias("spans"))
    rows = texts(docs, *more).withColumn("version", F.xxhash64("text")).join(spans, ["doc_id", "version"])

    @F.pandas_udf(ArrayType(StringType()))
    def cut(text: pd.Series, size: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([taken_texts(t, n, [(s["first"], s["words"]) for s in x]) for t, n, x in zip(text, size, spans)])

    once = rows.dropDuplicates(["doc_id", "version"])
    return with_null_ids(once.select("doc_id", F.explode(cut(F.col("text").cast("string"), "size", "spans")).alias("text"), *more))
