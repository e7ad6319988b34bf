"""SimHash components against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
from samples import SCHEMA, documents
from xxhash import xxh64_intdigest

from settlekit.llm import simhash

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text, k):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    """doc_id → least doc_id reachable, by looking at all pairs again and again."""
    root = {d: d for d, _ in prints}
    near = [(a, b) for a, p in prints for b, q in prints if a < b and (p ^ q).bit_count() <= radius]
    while any(root[a] != root[b] for a, b in near):
        for a, b in near:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_equal_those_of_all_pairs(spark):
    rows = documents()
    got = {r["doc_id"]: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = [(r[0], plain_fingerprint(r[1], 4)) for r in rows]
    assert {d: r["fingerprint"] % (1 << 64) for d, r in got.items()} == dict(prints)
    assert {d: r["component_id"] for d, r in got.items()} == plain_components(prints, 4)


def test_pairs_within_buckets_equal_a_plain_count():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 1 << 63, 12, dtype=np.int64)[rng.integers(0, 12, 700)]
    for _ in range(5):
        prints = prints ^ (np.int64(1) << rng.integers(0, 63, 700))
    bucket = np.sort(rng.integers(0, 9, 700)) // 3
    for radius in (0, 4, 7):
        got = {(int(i), int(j)) for a, b in simhash.near_pairs(bucket, prints, radius) for i, j in zip(a, b)}
        far = np.bitwise_count(prints[:, None] ^ prints[None, :])
        want = np.argwhere((far <= radius) & (bucket[:, None] == bucket[None, :]))
        assert got == {(int(i), int(j)) for i, j in want if i < j}


def test_overfull_buckets_are_tiled_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 3)
    prints = [(1 << i) | (1 << j) for i in range(20) for j in range(i)]
    nodes = spark.createDataFrame(list(enumerate(prints)), "node long, print long")
    found = simhash.connected_components(simhash.links(nodes, 4, len(prints))).collect()
    assert {r["root"] for r in found} == {0} and len(found) == len(prints) - 1


def test_missing_ids_repeated_rows_and_no_rows(spark):
    rows = [(None, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (9, None)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in got) == [(0, None), (3, None), (3, None), (9, 9)]
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
