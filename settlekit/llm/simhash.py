"""Near-duplicate documents by SimHash and bit-sliced comparison.

Fingerprints that differ in few bits agree wholly on some pair of bit blocks,
so only those that share such a pair are compared. The comparison keeps 64
fingerprints as 64 bit planes and counts differing bits for all of them at
once with word-wide adders."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from settlekit.functions.joins import join_counted
from settlekit.llm.common import shuffle_partitions, texts, with_null_ids
from settlekit.operators.components import connected_components
from settlekit.session import stored

BITS = 64
SEED = 42
# Shingles whose bits are counted at once, and comparisons held at once.
CHUNK = 1 << 15
# Fingerprints of one overfull bucket that are compared in one go.
TILE = 2048
# Fingerprints looked at to find overfull buckets.
SAMPLE = 1 << 17


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts, ends = (ends - sizes).tolist(), ends[min(shingle, len(words)) - 1:].tolist()
    total = np.zeros(BITS, np.int64)
    for i in range(0, len(ends), CHUNK):
        hashes = b"".join([xxh64_digest(joined[s:e], SEED) for s, e in zip(starts[i:i + CHUNK], ends[i:i + CHUNK])])
        total += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(total * 2 > len(ends)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            b["print"] = [fingerprint(t, shingle) for t in b["text"]]
            yield b[["doc_id", "print"]]

    return texts(docs).mapInPandas(run, "doc_id long, print long")


def add(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry-save addition of three bits in every bit position."""
    both = a ^ b
    return both ^ c, (a & b) | (both & c)


def beyond(radius: int, digits: list[np.ndarray]) -> np.ndarray:
    """Bit positions whose count, given by its binary digits from the lowest
    on, exceeds ``radius``."""
    more, same = np.zeros_like(digits[0]), ~np.zeros_like(digits[0])
    for i in range(len(digits) - 1, -1, -1):
        if radius >> i & 1:
            same = same & digits[i]
        else:
            more = more | (same & digits[i])
            same = same & ~digits[i]
    return more


def near_pairs(bucket: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (i, j), i < j, of rows in one bucket whose fingerprints
    differ in at most ``radius`` bits (7 at most). Buckets lie together."""
    n = len(prints)
    blocks = -(-n // BITS)
    bits = np.zeros((blocks * BITS, BITS), np.uint8)
    bits[:n] = np.unpackbits(prints.astype(">i8").view(np.uint8).reshape(n, 8), axis=1)
    upright = np.ascontiguousarray(bits.reshape(blocks, BITS, BITS).transpose(0, 2, 1))
    planes = np.packbits(upright, axis=2, bitorder="little").view("<u8")[:, :, 0]
    own = np.where(bits[:n].T == 1, ~np.uint64(0), np.uint64(0))
    row = np.arange(n)
    last = np.searchsorted(bucket, bucket, side="right") - 1
    row, last = row[last > row], last[last > row]
    spans = last // BITS - (row + 1) // BITS + 1
    begin = np.cumsum(spans) - spans
    for lo, hi in chunks(spans):
        i = np.repeat(row[lo:hi], spans[lo:hi])
        block = (i + 1) // BITS + np.arange(len(i)) - np.repeat(begin[lo:hi] - begin[lo], spans[lo:hi])
        end = np.repeat(last[lo:hi], spans[lo:hi]) - block * BITS
        after = np.maximum(i + 1 - block * BITS, 0).astype(np.uint64)
        open_ = (~np.uint64(0) << after) & (~np.uint64(0) >> np.maximum(BITS - 1 - end, 0).astype(np.uint64))
        ones, twos, fours, eights = (np.zeros(len(i), np.uint64) for _ in range(4))
        for p in range(0, BITS, 8):
            d = [planes[block, k] ^ own[k, i] for k in range(p, p + 8)]
            ones, a = add(ones, d[0], d[1])
            ones, b = add(ones, d[2], d[3])
            twos, e = add(twos, a, b)
            ones, a = add(ones, d[4], d[5])
            ones, b = add(ones, d[6], d[7])
            twos, f = add(twos, a, b)
            fours, more = add(fours, e, f)
            eights = eights | more
            open_ = open_ & ~beyond(radius, [ones, twos, fours, eights])
            live = open_ != 0  # a block ends here once all its distances exceed the radius
            i, block, open_, ones, twos, fours, eights = (
                x[live] for x in (i, block, open_, ones, twos, fours, eights))
        cell, bit = np.nonzero(np.unpackbits(open_.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        yield i[cell], block[cell] * BITS + bit


def chunks(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges whose sizes add up to about ``CHUNK``."""
    group = np.cumsum(sizes) // CHUNK
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    return ((a, b) for a, b in zip(edges, edges[1:]) if b > a)


def join_up(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots of the rows once rows ``a`` and ``b`` are linked pairwise."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b = np.minimum(x, y)[apart], np.maximum(x, y)[apart]
        np.minimum.at(root, b, a)
        while (root != root[root]).any():
            root = root[root]


def bucket_of(blocks: tuple[np.ndarray, ...]) -> Column:
    """The bucket of a fingerprint for one choice of bit blocks."""
    mask = sum(1 << int(bit) for block in blocks for bit in block)
    signed = mask - (1 << BITS) if mask >> BITS - 1 else mask
    return F.xxhash64(F.lit(signed), F.col("print").bitwiseAND(F.lit(signed)))


def links(nodes: DataFrame, radius: int, total: int) -> DataFrame:
    """Links (a, b) that connect the ``total`` distinct fingerprints of
    ``nodes`` (node, print) within ``radius`` bits, through others or
    directly. A bucket gives at most one link per member, not all pairs."""
    split = np.array_split(np.arange(BITS), radius + 2)
    buckets = F.explode(F.array(*[bucket_of(two) for two in combinations(split, 2)])).alias("bucket")

    # Overfull buckets are cut into tiles, and each pair of tiles is compared
    # on its own. Which ones count as overfull does not change the result.
    share = min(1.0, SAMPLE / max(1, total))
    seen = nodes.where(F.pmod(F.xxhash64("print", F.lit(1)), F.lit(1 << 20)) < int(share * (1 << 20)))
    full = (seen.select(buckets).groupBy("bucket").count()
            .where(F.col("count") >= max(2, TILE * share))
            .select("bucket", F.ceil(F.col("count") / (share * TILE)).cast("int").alias("tiles")))
    tile = F.pmod(F.xxhash64("print", F.lit(2)), F.col("tiles"))
    tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    dealt = (nodes.select("node", "print", buckets).join(F.broadcast(full), "bucket", "left")
             .withColumn("tiles", F.coalesce("tiles", F.lit(1))).withColumn("own", tile).withColumn("other", tiles)
             .select("node", "print", F.when(F.col("tiles") == 1, F.col("bucket")).otherwise(
                 F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))).alias("bucket")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for b in batches:
            if b.empty:
                continue
            held.append(b)
            if b["bucket"].iat[0] == b["bucket"].iat[-1] == held[0]["bucket"].iat[0]:
                continue  # still inside one bucket
            rows = pd.concat(held)
            open_ = rows["bucket"].to_numpy() == rows["bucket"].iat[-1]
            held = [rows[open_]]
            yield joined(rows[~open_])
        if held:
            yield joined(pd.concat(held))

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        node, root = rows["node"].to_numpy(), np.arange(len(rows))
        for a, b in near_pairs(rows["bucket"].to_numpy(), rows["print"].to_numpy(), radius):
            root = join_up(root, a, b)
        moved = np.flatnonzero(root != np.arange(len(rows)))
        return pd.DataFrame({"a": node[moved], "b": node[root[moved]]})

    return (dealt.repartition(shuffle_partitions(nodes), "bucket").sortWithinPartitions("bucket", "print")
            .mapInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of ``docs`` (doc_id,
    text): the least doc_id that can be reached over fingerprints at most
    ``radius`` bits apart (7 at most).

    A text of fewer words than ``shingle`` is one shingle; null, empty and
    blank texts have fingerprint 0, which links like any other. A missing
    doc_id sorts before all others, repeated rows are all returned, and other
    columns are ignored."""
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies")),
                   "distinct-fingerprints")
    sizes = nodes.agg(F.count(F.lit(1)), F.coalesce(F.sum("copies"), F.lit(0))).first()
    roots = connected_components(links(nodes.select("node", "print"), radius, sizes[0]))
    facts = nodes.join(roots, "node", "left").select("print", "copies", F.coalesce("root", "node").alias("component_id"))
    found = join_counted(prints, facts, "print", "copies", sizes[1])
    return with_null_ids(found.select("doc_id", F.col("print").alias("fingerprint"),
                                      F.nullif("component_id", F.lit(-(1 << 63))).alias("component_id")))
