"""Near duplicates by shingle sets against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
from samples import SCHEMA, documents

from settlekit.llm import chosen_paths as cp

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_set(text, k):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def plain_components(sets: dict, percent: int) -> dict:
    """doc_id → least doc_id reachable, by looking at all pairs again and again."""
    root = {d: d for d in sets}
    near = [(a, b) for a, p in sets.items() for b, q in sets.items() if a < b and p and q
            and 100 * len(p & q) >= percent * len(p | q)]
    while any(root[a] != root[b] for a, b in near):
        for a, b in near:
            root[a] = root[b] = min(root[a], root[b])
    return root


def check(spark, rows):
    got = {r["doc_id"]: r for r in cp.near_duplicates(spark.createDataFrame(rows, SCHEMA), 4).collect()}
    sets = {r[0]: plain_set(r[1], 4) for r in rows}
    assert len(got) == len(rows)
    assert {d: r["n_shingles"] for d, r in got.items()} == {d: len(s) for d, s in sets.items()}
    roots = plain_components(sets, 80)
    assert {d: r["component_id"] for d, r in got.items()} == roots
    assert {d for d, r in got.items() if r["kept"]} == {d for d, root in roots.items() if d == root}


def test_components_equal_those_of_all_pairs(spark):
    check(spark, documents())


def test_large_nodes_branch_and_are_cut_into_tiles(spark, monkeypatch):
    """Long chains of near copies about as similar as the limit."""
    rng = random.Random(4)
    rows = []
    for _ in range(6):
        words = [str(rng.randrange(10 ** 6)) for _ in range(90)]
        for _ in range(60):
            words[rng.randrange(90)] = str(rng.randrange(10 ** 6))
            words = words[rng.randint(0, 1):] + ["x"]
            rows.append((len(rows), " ".join(words), "", "", 0, ""))
    monkeypatch.setattr(cp, "LEAF", 8)
    monkeypatch.setattr(cp, "TILE", 16)
    monkeypatch.setattr(cp, "TILE_SHINGLES", 1500)
    check(spark, rows)


def test_links_span_all_classes():
    rng = np.random.default_rng(1)
    for n in (1, 2, 30, 90):
        near = np.triu(rng.random((n, n)) < 1.2 / n, 1)
        near = near | near.T
        root, want = list(range(n)), list(range(n))
        for a, b in cp.spanning(n, lambda i, others: near[i, others]):
            assert near[a, b]
            root = [root[a] if r == root[b] else r for r in root]
        for a, b in np.argwhere(near):
            want = [want[a] if r == want[b] else r for r in want]
        assert len(set(zip(root, want))) == len(set(root)) == len(set(want))


def test_missing_ids_repeated_rows_and_no_rows(spark):
    rows = [(None, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (9, None), (10, "")]
    got = cp.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in got), key=str) == [
        (0, None, True), (10, 10, True), (3, None, False), (3, None, False), (9, 9, True)]
    assert cp.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
