"""Exact de-duplication, top-k search and source mixing against plain
versions of each."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest
from samples import SCHEMA, documents

from settlekit.llm import block_search, source_mixture
from settlekit.llm.digest_index import DigestIndex
from settlekit.session import run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def new_index(spark):
    return DigestIndex(spark, f"digests_{uuid.uuid4().hex}", run_folder(spark, "index"), 8)


def test_equal_texts_share_the_longest(spark):
    rows = documents()
    groups = defaultdict(list)
    for r in rows:
        groups["".join(WORD.findall(r[1] or ""))].append((-len(r[1] or ""), r[0]))
    want = {(d, min(g)[1], len(g), d == min(g)[1], hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for _, d in g}
    got = new_index(spark).add(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(rows)


def test_later_deliveries_meet_the_index(spark):
    index, schema = new_index(spark), "doc_id long, text string"
    assert index.add(spark.createDataFrame([], schema)).collect() == []
    index.add(spark.createDataFrame([(5, "a b"), (6, "c")], schema)).collect()
    reopened = DigestIndex(spark, index.table, "unused", 8)
    got = reopened.add(spark.createDataFrame([(1, "a  b"), (2, "d"), (None, None)], schema)).collect()
    assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in got} == {(1, 5, False), (2, 2, True), (None, None, True)}
    assert spark.table(index.table).count() == 4


@pytest.mark.parametrize("scale", [1, 1e6])
def test_top_k_equals_all_products(spark, scale):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8)) * scale
    vectors = (centres[rng.integers(0, 6, 900)] + rng.normal(size=(900, 8)) * scale / 20).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900 + i, vectors[0]) for i in range(50)]
    odd = [(1000, None), (1050, [1.0, None] * 4), (1100, [float("nan")] * 8), (1150, [float("inf")] * 8), (None, vectors[1]), (1200, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)
    got = defaultdict(list)
    for r in sorted(block_search.top_k(df, df.where("vec_id % 50 = 0")).collect()):
        got[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    whole = {i: [int(np.floor(x * 256)) for x in v] + [0] * (8 - len(v)) for i, v in [*rows, odd[-1]]}
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        assert got.pop(q) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert not got


def test_blocks_below_the_bound_are_not_scored(monkeypatch):
    rng = np.random.default_rng(1)
    kinds = np.repeat(np.arange(10), 400)
    weights = np.eye(10, dtype=np.int64)[kinds] * 900 + rng.integers(0, 9, (4000, 10))
    scored = []
    real = block_search.products
    monkeypatch.setattr(block_search, "products", lambda a, b: scored.append(len(b)) or real(a, b))
    best = block_search.Best(np.array([-1]), 5)
    block_search.search(best, weights[:1], np.arange(4000), weights)
    assert sum(scored[3:]) < 1000 and len(best.q) == 5


def test_permutations_hold_every_number_once():
    for size in (1, 2, 3, 17, 1000, 4097):
        got = source_mixture.permuted(np.arange(size), size, [3, 1])
        assert sorted(got.tolist()) == list(range(size))


def test_targets_are_capped_and_shared_again():
    got = source_mixture.targets(np.array([10, 1000, 500, 0]), np.array([5.0, 2, 1, 5]), 3)
    assert got[0] == 30 and got[3] == 0 and got.sum() == pytest.approx(1510) and got[1] == pytest.approx(2 * got[2])


def test_mixture_meets_its_targets(spark):
    rows = documents(n=200)
    df = spark.createDataFrame(rows, SCHEMA)
    got = source_mixture.words_taken(source_mixture.mix(df)).collect()
    assert Counter((r["doc_id"], r["size"]) for r in got) == Counter((r[0], len(WORD.findall(r[1] or ""))) for r in rows)
    taken, target = Counter(), {}
    for r in got:
        taken[r["number"]] += r["taken"]
        target[r["number"]] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    assert all(abs(taken[n] - t) <= 0.02 * t + 2 * source_mixture.BLOCK for n, t in target.items())
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in got))
    words = Counter()
    for r in source_mixture.mixed_documents(df, more=("source",)).collect():
        words[r["doc_id"]] += len(WORD.findall(r["text"]))
    assert words == {r["doc_id"]: r["taken"] for r in got if r["taken"]}


def test_mixture_of_nothing_and_of_missing_values(spark):
    schema = "doc_id long, text string, source string"
    assert source_mixture.words_taken(source_mixture.mix(spark.createDataFrame([], schema))).collect() == []
    odd = spark.createDataFrame([(None, "a b", None), (1, None, "x"), (1, None, "x"), (2, "c", None)], schema)
    got = source_mixture.words_taken(source_mixture.mix(odd)).collect()
    assert sorted((r["doc_id"] or 0, r["taken"]) for r in got) == [(0, 2), (1, 0), (1, 0), (2, 1)]
    assert source_mixture.taken_texts("a b c d", 4, [(0, 2), (2, 2), (2, 2)]) == ["a b c d", "c d"]
