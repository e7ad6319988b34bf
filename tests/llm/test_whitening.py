"""Whitened vectors and incremental spectra against a direct decomposition."""

from __future__ import annotations

import numpy as np

from settlekit.llm import whitening

SCHEMA = "vec_id long, vector array<double>, n string, whitened string, component string"


def made_up_vectors(n: int, size: int) -> np.ndarray:
    """Whole numbers far from zero, with repeated rows, a constant dimension
    and two dimensions that always agree."""
    rng = np.random.default_rng(n)
    rows = np.floor(rng.standard_normal((n, size)) @ rng.standard_normal((size, size)) * 100) + 100_000
    rows[: n // 4] = rows[0]
    rows[:, 1], rows[:, 2] = 7, rows[:, 3]
    return rows


def test_updates_and_joins_equal_a_direct_decomposition():
    for n, size in ((1, 4), (3, 5), (60, 8), (400, 33)):
        rows = made_up_vectors(n, size)
        parts = [whitening.Spectrum.empty(size) for _ in range(3)]
        for i, row in enumerate(rows):
            parts[i % 3].add(row)
        total = whitening.Spectrum.empty(size)
        for part in parts:
            total.join(part)
        centred = rows - rows.mean(axis=0)
        scatter = centred.T @ centred
        near = 1e-12 * max(1.0, np.abs(scatter).max())
        assert np.allclose(total.basis * total.values @ total.basis.T, scatter, rtol=0, atol=near)
        assert np.allclose(total.basis.T @ total.basis, np.eye(size), rtol=0, atol=1e-12)
        assert np.allclose(total.values, np.linalg.eigvalsh(scatter), rtol=0, atol=near)


def test_secular_roots_near_their_poles():
    d = np.array([0.0, 1e-9, 1.0, 1.0 + 1e-12, 5e6])
    w = np.array([1e-20, 3.0, 1e-14, 2.0, 1e3])
    pole, off = whitening.secular_roots(d, w)
    apart = (d - d[pole][:, None]) - off[:, None]
    value, size = 1 + (w / apart).sum(axis=1), 1 + np.abs(w / apart).sum(axis=1)
    assert (np.abs(value) <= 1e-13 * size).all()
    roots = d[pole] + off
    assert (roots >= d).all() and (roots[:-1] <= d[1:]).all()


def test_whitened_vectors(spark):
    rows = made_up_vectors(300, 12)
    odd = [(1, None), (2, []), (3, [1.0, None] * 6), (4, [float("nan")] * 12), (5, [float("inf")] * 12), (6, [1.0])]
    data = [(None if i == 9 else 100 + i, row.tolist()) for i, row in enumerate(rows)] + odd
    found = whitening.whitened_vectors(spark.createDataFrame([(*r, "a", "b", "c") for r in data], SCHEMA), 11).collect()
    values, basis = np.linalg.eigh(np.cov(rows.T, bias=True))
    order = np.argsort(-values)
    want = (rows - rows.mean(axis=0)) @ basis[:, order] / np.sqrt(np.maximum(values[order], 1e-9))
    got = {(r["vec_id"], r["component"]): r for r in found}
    assert len(found) == 300 * 11 and {r["n"] for r in found} == {300} and found[0]["identity_error"] < 1e-9
    for k in range(10):
        ours = np.array([got[None if i == 9 else 100 + i, k + 1]["whitened"] for i in range(300)])
        assert min(np.abs(ours - want[:, k]).max(), np.abs(ours + want[:, k]).max()) < 1e-8
        assert abs(got[100, k + 1]["explained"] - values[order[k]] / values.sum()) < 1e-12
    assert got[100, 11]["whitened"] is None  # two dimensions add no variance


def test_equal_vectors_and_none(spark):
    same = spark.createDataFrame([(i, [3.0, 4.0], "", "", "") for i in range(3)], SCHEMA)
    assert [(r["whitened"], r["explained"], r["identity_error"]) for r in whitening.whitened_vectors(same).collect()] == [(None,) * 3] * 6
    assert whitening.whitened_vectors(spark.createDataFrame([(1, None, "", "", "")], SCHEMA)).collect() == []
