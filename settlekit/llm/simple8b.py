"""Token-id files in Simple-8b words.

A 64-bit word holds as many ids as fit at one width; its top four bits, the
selector, name the width. Ids are coded in blocks of 128 whose word offsets
are stored, so that all blocks of a segment decode at once in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.common import NO_ID, ranges, texts
from settlekit.llm.tokens import word_ids

BLOCK = 128
SEGMENT = 1 << 20

# Ids in a word by selector, and the bits of each. The last is the escape: an
# id too wide for the others, alone in its word.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

SEGMENTS = ("part int, first long, doc_ids array<long>, doc_tokens array<long>, "
            "words binary, block_ends binary")


def widest(bits: np.ndarray) -> dict[int, np.ndarray]:
    """For each count of ids, the widest of so many from each place on. A window
    is covered by two that are at least half as long."""
    found = {1: bits}
    for count in sorted(set(COUNTS.tolist()) - {1}):
        half = max(c for c in found if c < count)
        ahead = np.zeros_like(bits)
        ahead[:, :half - count] = found[half][:, count - half:]
        found[count] = np.maximum(found[half], ahead)
    return found


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of ``ids`` and the end of each block in them."""
    blocks, width = -(-len(ids) // BLOCK), BLOCK + int(COUNTS[0])
    grid = np.zeros((blocks, width), np.uint64)
    flat = np.zeros(blocks * BLOCK, np.uint64)
    flat[:len(ids)] = ids
    grid[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    # Past the end of a block lie zeros, which fit anywhere.
    bits = np.frexp(grid.astype(np.float64))[1].astype(np.uint8)
    windows = widest(bits)
    choice = np.full((blocks, width), len(COUNTS) - 1, np.int8)
    for s in range(len(COUNTS) - 2, -1, -1):
        choice[windows[int(COUNTS[s])] <= WIDTHS[s]] = s
    ends = np.full(blocks, BLOCK)
    if blocks:
        ends[-1] = len(ids) - (blocks - 1) * BLOCK
    at, rows, found = np.zeros(blocks, np.int64), np.arange(blocks), []
    while len(rows):
        s = choice[rows, at]
        found.append((rows, at, s))
        at = at + COUNTS[s]
        open_ = at < ends[rows]
        rows, at = rows[open_], at[open_]
    if not found:
        return np.zeros(0, "<u8"), np.zeros(0, "<u4")
    row, at, s = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((at, row))
    row, at, s = row[order], at[order], s[order]
    words = s.astype("<u8") << np.uint64(60)
    cells, first = grid.ravel(), row * width + at
    for k in np.unique(s):
        own = np.flatnonzero(s == k)
        start, word = first[own], words[own]
        for i in range(COUNTS[k]):
            word |= cells[start + i] << np.uint64(i * WIDTHS[k])
        words[own] = word
    return words, np.cumsum(np.bincount(row, minlength=blocks)).astype("<u4")


def decode(words: np.ndarray, block_ends: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that ``encode`` has put into ``words``."""
    s = (words >> np.uint64(60)).astype(np.int64)
    per_block = np.diff(block_ends.astype(np.int64), prepend=0)
    row = np.repeat(np.arange(len(block_ends)), per_block)
    before = np.cumsum(COUNTS[s]) - COUNTS[s]
    at = before - before[np.repeat(np.cumsum(per_block) - per_block, per_block)]
    grid = np.zeros((len(block_ends), BLOCK + int(COUNTS[0])), "<u4")
    for k in np.unique(s):
        own = np.flatnonzero(s == k)
        for i in range(COUNTS[k]):
            grid[row[own], at[own] + i] = (words[own] >> np.uint64(i * WIDTHS[k])) & np.uint64((1 << int(WIDTHS[k])) - 1)
    return grid[:, :BLOCK].reshape(-1)[:n]


def segment(part: int, first: int, docs: list[tuple[int, bytes]], dtype: np.dtype) -> tuple:
    ids = np.frombuffer(b"".join(i for _, i in docs), dtype)
    words, ends = encode(ids)
    return part, first, [d for d, _ in docs], [len(i) // dtype.itemsize for _, i in docs], words.tobytes(), ends.tobytes()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the ids to a new
    folder, in ascending doc_id order over its files and within each.

    A file is Parquet, which any store takes and Spark commits as a whole; a
    row is a segment of about a million ids in Simple-8b words. A null or
    empty text holds ``end_id`` alone, a missing doc_id comes first, repeated
    rows are all written, and other columns are ignored."""
    rows = texts(docs)
    plan = ranges(rows, "doc_id")

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_ids(tokenizer)
        end = np.array([end_id], words.dtype).tobytes()
        for b in batches:
            yield pd.DataFrame({"part": plan.find(b["doc_id"]), "doc_id": b["doc_id"],
                                "ids": [ids + end for ids in words.of_texts(b["text"])]})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dtype = word_ids(tokenizer).dtype
        names = [c.split()[0] for c in SEGMENTS.split(", ")]
        part, first, held, size = 0, 0, [], 0
        for b in batches:
            for part, doc, ids in zip(b["part"], b["doc_id"], b["ids"]):
                held.append((None if doc == NO_ID else doc, ids))
                size += len(ids) // dtype.itemsize
                if size >= SEGMENT:
                    yield pd.DataFrame([segment(part, first, held, dtype)], columns=names)
                    first, held, size = first + size, [], 0
        if held:
            yield pd.DataFrame([segment(part, first, held, dtype)], columns=names)

    (rows.mapInPandas(tokenise, "part int, doc_id long, ids binary")
     .repartitionById(plan.count, "part").sortWithinPartitions("doc_id", "ids").mapInPandas(pack, SEGMENTS)
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a folder of token files: doc_id, start (ids of
    all documents before it) and ids as little-endian unsigned 32-bit
    integers. The driver reads one token count per file."""
    files = spark.read.schema(SEGMENTS).parquet(path)
    count = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    sizes = {r["part"]: r["n"] for r in files.groupBy("part").agg(F.sum(count).alias("n")).collect()}
    before, total = {}, 0
    for part in sorted(sizes):
        before[part], total = total, total + sizes[part]

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples(index=False):
                sizes = np.asarray(r.doc_tokens, np.int64)
                ids = decode(np.frombuffer(r.words, "<u8"), np.frombuffer(r.block_ends, "<u4"), int(sizes.sum()))
                ends = np.cumsum(sizes)
                yield pd.DataFrame({"doc_id": pd.array(r.doc_ids, "Int64"), "start": before[r.part] + r.first + ends - sizes,
                                    "ids": [ids[e - n:e].tobytes() for e, n in zip(ends, sizes)]})

    return files.mapInPandas(unpack, "doc_id long, start long, ids binary")
