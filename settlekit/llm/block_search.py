"""Exact top-k search by inner product with block-at-a-time pruning.

Each task holds ranges of documents as forward-indexed blocks with the largest
and smallest weight of every term. A query visits blocks in the order of the
best score they could hold and stops once that falls below its k-th score."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from settlekit.session import stored

BLOCK = 128
# Queries sent to all tasks at once; more are answered in further passes.
QUERIES_AT_ONCE = 1 << 15

HITS = "q long, query_id long, vec_id long, score long"
EMPTY = np.iinfo(np.int64).min


def weighted(vectors: DataFrame, scale: int) -> DataFrame:
    """Vectors as whole-number weights floor(scale * x). Those that are null
    or hold a null or non-finite component are left out."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & sound)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("weights")))


def matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Weights as rows of one width; missing terms weigh nothing."""
    out = np.zeros((len(rows), width), np.int64)
    for i, r in enumerate(rows):
        out[i, :len(r)] = r
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` with those of ``b``."""
    peak = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if peak < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    wide = a.astype(object) @ b.astype(object).T
    return np.clip(wide, EMPTY + 1, np.iinfo(np.int64).max).astype(np.int64)


class Best:
    """The k best (score, vec_id) of every query so far."""

    def __init__(self, ids: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.q, self.vec, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(len(ids), EMPTY)

    def add(self, q: np.ndarray, vec: np.ndarray, score: np.ndarray) -> None:
        q, vec, score = (np.concatenate(x) for x in ((self.q, q), (self.vec, vec), (self.score, score)))
        order = np.lexsort((vec, -score, q))
        rank = np.arange(len(q)) - np.searchsorted(q[order], q[order])
        order = order[rank < self.k]
        self.q, self.vec, self.score = q[order], vec[order], score[order]
        last = np.flatnonzero(rank[rank < self.k] == self.k - 1)
        self.least[self.q[last]] = self.score[last]


def search(best: Best, queries: np.ndarray, ids: np.ndarray, weights: np.ndarray) -> None:
    """Take the documents ``ids`` into account. They are first put in the
    order of the pivot nearest to them, so that blocks hold like documents."""
    pivots = weights[::max(1, len(weights) // 64)]
    order = np.lexsort((ids, np.argmax(products(weights, pivots), axis=1)))
    ids, weights = ids[order], weights[order]
    starts = np.arange(0, len(ids), BLOCK)
    most, least = np.maximum.reduceat(weights, starts), np.minimum.reduceat(weights, starts)
    bound = products(np.maximum(queries, 0), most) + products(np.minimum(queries, 0), least)
    visit = np.argsort(-bound, axis=1)
    for turn in range(len(starts)):
        block = visit[:, turn]
        active = np.flatnonzero(bound[np.arange(len(queries)), block] >= best.least)
        if not len(active):
            break
        found = []
        for b in np.unique(block[active]):
            own = active[block[active] == b]
            part = slice(starts[b], starts[b] + BLOCK)
            score = products(queries[own], weights[part])
            hit = (score >= best.least[own][:, None]) & (ids[part] != best.ids[own][:, None])
            q, d = np.nonzero(hit)
            found.append((own[q], ids[part][d], score[q, d]))
        best.add(*(np.concatenate(x) for x in zip(*found)))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) with the highest inner
    product for each row of ``queries`` (the same columns), without those that
    share its vec_id; ties go to the smaller vec_id. Returns query_id, rank
    from 1, vec_id and score.

    Components count as whole numbers floor(scale * x). Vectors without an id,
    or null, or with a null or non-finite component take no part; a shorter
    vector counts as filled up with zeros. Repeated rows are each a result of
    their own, repeated queries are answered once. Scores beyond 64 bits are
    held at the limit."""
    spark = vectors.sparkSession
    rows = weighted(vectors, scale)
    asked = stored(weighted(queries, scale).distinct(), "queries")
    total, width = asked.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("weights")), F.lit(0))).first()
    passes = -(-total // QUERIES_AT_ONCE)
    found = spark.createDataFrame([], HITS)
    for n in range(passes):
        chunk = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == n).toPandas()
        sent = spark.sparkContext.broadcast((chunk["vec_id"].to_numpy(), matrix(chunk["weights"], width)))

        def scan(batches: Iterator[pd.DataFrame], n: int = n, sent=sent) -> Iterator[pd.DataFrame]:
            ids, wanted = sent.value
            best = Best(ids, k)
            for b in batches:
                if len(b):
                    longest = max(width, max(map(len, b["weights"])))
                    search(best, wanted, b["vec_id"].to_numpy(), matrix(b["weights"], longest)[:, :width])
            yield pd.DataFrame({"q": best.q * passes + n, "query_id": ids[best.q], "vec_id": best.vec, "score": best.score})

        # Stored before the next pass, so that only one chunk is ever broadcast.
        found = found.unionByName(stored(rows.mapInPandas(scan, HITS), "hits"))
        sent.destroy()
    rank = F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
