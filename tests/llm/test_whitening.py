"""Whitening against a direct computation with numpy."""

from __future__ import annotations

import numpy as np
import pytest

from shopmart.llm import whitening


def _table(spark, vectors):
    rows = [(k, v, None) for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened double")


def test_components_equal_a_direct_computation(spark):
    draw = np.random.default_rng(4)
    mixed = draw.normal(size=(300, 5)) @ draw.normal(size=(5, 5))
    vectors = [*mixed.astype(np.float32).tolist()]
    vectors += [vectors[7]] * 40 + [None, [None] * 5, [1.0, float("nan"), 0.0, 0.0, 0.0],
                                    [float("inf"), 0.0, 0.0, 0.0, 0.0], []]
    got = whitening.whiten(_table(spark, vectors).repartition(5), components=3).collect()
    x = np.floor(np.array(vectors[:340], np.float32).astype(float) * 64).astype(int) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    variances, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    variances, directions = variances[::-1], directions[:, ::-1]
    white = (x - sums / n) @ directions / np.sqrt(variances)
    assert len(got) == 340 * 3
    signs = {}
    for r in got:
        k = r.component - 1
        assert r.n == n and r.deviation == int(((n * x[r.vec_id] - sums) ** 2).sum())
        assert r.explained == pytest.approx(variances[k] / variances.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
        sign = signs.setdefault(k, np.sign(r.whitened * white[r.vec_id, k]))
        assert r.whitened == pytest.approx(sign * white[r.vec_id, k], abs=1e-6)


def test_large_entries_keep_covariances_exact(spark):
    vectors = [[3e5, 1.0], [-3e5, 1.25], [0.0, 7.0], [3e5, 2.0]]
    x = spark.createDataFrame([([int(64 * a) for a in v],) for v in vectors], "x array<long>")
    n, _, matrix = whitening.covariance(x, 2)
    exact = np.cov((np.array(vectors) * 64).T, bias=True)
    assert n == 4 and np.allclose(matrix, exact, rtol=1e-12)


def test_tables_without_variance_give_nothing(spark):
    assert whitening.whiten(_table(spark, [None])).count() == 0
    assert whitening.whiten(_table(spark, [[1.0, 2.0]] * 3)).count() == 0
    with pytest.raises(ValueError, match="entries"):
        whitening.whiten(_table(spark, [[1.0], [1.0, 2.0]]))
