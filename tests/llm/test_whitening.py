"""Whitened embeddings against a dense computation."""

import numpy as np
import pytest

from cooccur.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, x string"


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors with many copies of one, nulls, gaps, infinities and another length."""
    draw = np.random.default_rng(5)
    rows = [(n, v.tolist(), "mine") for n, v in enumerate(draw.normal(size=(80, 6)) @ np.diag([3, 2, 1, 1, 0.5, 0.2]))]
    rows += [(100 + n, rows[0][1], "mine") for n in range(60)] + [rows[1], (None, rows[2][1], "mine")]
    bad = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [1.0] * 5 + [float("inf")], [1e30] * 6, [1.0, 2.0]]
    return rows + [(200 + n, v, "mine") for n, v in enumerate(bad)]


@pytest.mark.parametrize("by_count", [False, True])
def test_matches_a_dense_computation(spark, vectors, by_count):
    found = whitening.whiten(spark.createDataFrame(vectors, SCHEMA), 3, by_count=by_count).collect()
    used = [(i, np.floor(256 * np.array(v, dtype=np.float32).astype(float)).astype(int)) for i, v, _ in vectors if i is None or i < 200]
    assert sorted((r["vec_id"] is None, r["vec_id"]) for r in found) == sorted((i is None, i) for i, _ in used)
    x = np.stack([v for _, v in used])
    x = x if by_count else np.unique(x, axis=0)
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    by_id = dict(used)
    for r in found:
        v = by_id[r["vec_id"]]
        assert r["n"] == len(x) and r["deviation"] == ((len(x) * v - x.sum(axis=0)) ** 2).sum()
        expected = (v - x.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3])
        assert np.abs(r["whitened"]) == pytest.approx(np.abs(expected), abs=1e-9)
        assert r["explained"] == pytest.approx(variances[::-1][:3] / variances.sum())
        assert r["identity_error"] < 1e-9
    signs = {tuple(np.sign(r["whitened"])) for r in found if r["vec_id"] == 0 or (r["vec_id"] or 0) >= 100}
    assert len(signs) == 1


def test_components_without_variance_are_left_out(spark):
    rows = [(n, [float(n), 2.0 * n, 7.0], "mine") for n in range(9)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), 3).collect()
    assert len(found) == 9 and all(len(r["whitened"]) == 1 and r["explained"] == [pytest.approx(1)] for r in found)
    same = spark.createDataFrame([(n, [1.0, 2.0], "mine") for n in range(3)], SCHEMA)
    assert whitening.whiten(same, 3).count() == 0
    assert whitening.whiten(same.limit(0), 3).count() == 0


def test_deviations_stay_exact_beyond_machine_arithmetic():
    x, sums = np.array([[2**20, -(2**20)]]), np.array([3, -5])
    for n in (10, 2**12, 2**30):
        exact = (n * 2**20 - 3) ** 2 + (-n * 2**20 + 5) ** 2
        assert whitening.deviations(x, n, sums) == [exact if exact < 2**63 else None]
