"""Packing documents into training sequences along a space-filling curve.

Documents that share vocabulary get nearby keys on a Hilbert curve. Their
token ids are laid end to end in key order and cut into sequences, so that a
sequence holds related documents and only the last one of all is not full."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm.common import ranges, texts, with_null_ids
from settlekit.llm.tokens import word_ids
from settlekit.session import stored

DIMENSIONS = 4
BITS = 10
BUCKETS = 4096

TOKENS = "doc_id long, id_key long, curve_key long, n long, ids binary"
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of grid cells (rows of ``bits``-bit
    coordinates), by Skilling's transform."""
    x = [cells[:, i].astype(np.uint64) for i in range(cells.shape[1])]
    sides = [np.uint64(1 << b) for b in range(bits - 1, 0, -1)]
    one = np.uint64(1)
    for side in sides:
        for i in range(len(x)):
            upper = (x[i] & side) != 0
            swap = np.where(upper, np.uint64(0), (x[0] ^ x[i]) & (side - one))
            x[i] = x[i] ^ swap
            x[0] = x[0] ^ np.where(upper, side - one, swap)
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for side in sides:
        turn ^= np.where((x[-1] & side) != 0, side - one, np.uint64(0))
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << one) | (((axis ^ turn) >> np.uint64(b)) & one)
    return key


@lru_cache(maxsize=1)
def projection() -> np.ndarray:
    """A fixed random map from hashed counts to a few dimensions."""
    return np.random.default_rng(20240229).standard_normal((BUCKETS, DIMENSIONS))


def grid_cell(ids: np.ndarray) -> np.ndarray:
    """The grid cell of a document: hashed id counts, damped, scaled to unit
    length and projected. Coordinates are about normal; tanh spreads them."""
    counts = np.sqrt(np.bincount(ids % BUCKETS, minlength=BUCKETS))
    point = counts @ projection() / max(1.0, np.linalg.norm(counts))
    return np.minimum((np.tanh(point) + 1) * (1 << BITS - 1), (1 << BITS) - 1)


def tokenise(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Ids (with the end id) and curve key of every document.

    The key's low bits come from a hash of doc_id, so that even copies of one
    document, which share a cell, spread over ranges."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_ids(tokenizer)
        end = np.array([end_id], words.dtype).tobytes()
        for b in batches:
            ids = [i + end for i in words.of_texts(b["text"])]
            cells = np.array([grid_cell(np.frombuffer(i, words.dtype)) for i in ids]).reshape(-1, DIMENSIONS)
            b["curve_key"] = ((hilbert_keys(cells, BITS).astype(np.int64) << 23) | (b["id_key"] & 0x7FFFFF))
            b["n"] = [len(i) // words.dtype.itemsize for i in ids]
            b["ids"] = ids
            yield b[["doc_id", "id_key", "curve_key", "n", "ids"]]

    return texts(docs).withColumn("id_key", F.xxhash64("doc_id")).mapInPandas(run, TOKENS)


def pack_along_curve(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences of ``length``
    ids; one row per piece of a document, its ``ids`` as little-endian
    unsigned 32-bit integers.

    ``tokenizer`` is a tokenizer file at the same path on every machine; each
    document ends with ``end_id``. A null or empty text is just that id.
    Repeated rows are packed each on its own, long texts continue in the next
    sequence, an empty table gives no pieces, and other columns are ignored."""
    tokens = stored(tokenise(docs, tokenizer, end_id), "packing-tokens")
    plan = ranges(tokens, "curve_key", F.col("n"))
    before = plan.before

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dtype, at = word_ids(tokenizer).dtype, None
        for b in batches:
            pieces = []
            for doc, part, ids in zip(b["doc_id"], b["part"], b["ids"]):
                at = int(before[part]) if at is None else at
                ids, start = np.frombuffer(ids, dtype).astype("<u4"), 0
                while start < len(ids):
                    n = min(len(ids) - start, length - at % length)
                    pieces.append((doc, start, n, ids[start:start + n].tobytes(), len(ids), at // length, at % length))
                    start, at = start + n, at + n
            yield pd.DataFrame(pieces, columns=[c.split()[0] for c in PIECES.split(", ")])

    ordered = (tokens.withColumn("part", plan.of("curve_key")).repartitionById(plan.count, "part")
               .sortWithinPartitions("curve_key", "id_key", "n"))
    return with_null_ids(ordered.select("doc_id", "part", "ids").mapInPandas(cut, PIECES))
