"""Principal components and whitening against plain numpy."""

import numpy as np
import pytest

from plexus.llm import whitening
from plexus.sources.tables import table_path


def symmetric(values):
    basis, _ = np.linalg.qr(np.random.default_rng(len(values)).standard_normal((len(values), len(values))))
    return basis @ np.diag(values) @ basis.T


@pytest.mark.parametrize("values", [
    [3.0], [2.0, 2.0], [5.0, 1.0, 1.0, 0.0], [0.0, 0.0, 0.0], [1e9, 1.0, 1e-3], list(np.geomspace(1e6, 1e-2, 64)),
    [4.0] * 10 + [1.0] * 20, list(1 + np.arange(40) * 1e-7)])
def test_components_of_symmetric_matrices(values):
    matrix = symmetric(values)
    found, axes = whitening.principal_components(matrix)
    scale = max(np.abs(matrix).max(), 1e-300)
    assert np.abs(found - np.sort(values)[::-1]).max() <= 1e-12 * scale * len(values)
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-12
    assert np.abs(matrix @ axes - axes * found).max() <= 1e-11 * scale


def expected(vectors):
    """(n, deviations, whitened, explained) by exact integers and numpy's own eigenvectors."""
    x = np.floor(np.array(vectors, float) * 1024).astype(np.int64) + 100_000
    n, total = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    order = np.argsort(-values)[:whitening.COMPONENTS]
    return (n, ((n * x - total) ** 2).sum(1), (x - total / n) @ axes[:, order] / np.sqrt(values[order]),
            values[order] / values.sum())


def test_embeddings_equal_plain_numpy(spark, sf_mid):
    rows = spark.read.parquet(table_path(sf_mid, "embeddings")).select("vec_id", "embedding").collect()
    usable = [r for r in rows if r.embedding and all(c is not None and np.isfinite(c) for c in r.embedding)]
    n, deviations, whitened, explained = expected([r.embedding for r in usable])
    found = {}
    for row in whitening.whitened_embeddings(spark, sf_mid).collect():
        found.setdefault(row.vec_id, {})[row.component] = row
    assert len(found) == len(usable)
    signs = np.sign([found[usable[0].vec_id][k + 1].whitened * whitened[0, k] for k in range(8)])
    for at, row in enumerate(usable):
        own = [found[row.vec_id][k + 1] for k in range(8)]
        assert {(r.n, r.deviation) for r in own} == {(n, deviations[at])}
        assert np.allclose([r.whitened for r in own] * signs, whitened[at], atol=1e-6)
        assert np.allclose([r.explained for r in own], explained, rtol=1e-6)
        assert max(r.identity_error for r in own) < 1e-6


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], "x"), (2, [0.0, 1.0], None), (2, [0.0, 1.0], "x"), (3, None, "x"), (4, [nan, 1.0], "x"),
            (5, [inf, 1.0], "x"), (6, [None, 1.0], "x"), (7, [], "x"), (8, [1.0, 2.0, 3.0], "x"), (None, [3.0, 3.0], "x")]
    table = spark.createDataFrame(rows, "id long, vector array<double>, n string")
    found = whitening.whiten(table).collect()
    assert sorted(r.id or 0 for r in found) == [0, 1, 2, 2]
    assert {r.n for r in found} == {4} and {len(r.whitened) for r in found} == {2}


def test_no_vectors_and_no_spread(spark):
    kind = "id long, vector array<double>"
    assert whitening.whiten(spark.createDataFrame([], kind)).count() == 0
    assert [tuple(r) for r in whitening.whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0])], kind)).sort("id").collect()] == [
        (1, 2, 0, [], [], 0.0), (2, 2, 0, [], [], 0.0)]
