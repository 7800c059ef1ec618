"""Whitening against the eigenvectors of the exact covariance."""

import math

import numpy as np
import pytest

from parcelcast.llm import whitening

NAN, INF = float("nan"), float("inf")


def exact(vectors):
    x = np.array([[math.floor(1024 * float(np.float32(c))) + 100000 for c in v] for v in vectors], dtype=object)
    n, sums = len(x), x.sum(0)
    deviation = ((n * x - sums) ** 2).sum(1)
    centred = np.array(n * x - sums, dtype=float) / n
    values, turned = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)
    return n, [int(d) for d in deviation], centred, values[order], turned[:, order]


def test_components_equal_an_eigensolver(spark):
    rng = np.random.default_rng(1)
    good = (rng.normal(size=(300, 12)) * np.arange(1, 13) @ rng.normal(size=(12, 12)) * 0.05 + 3).astype(np.float32).tolist()
    good += good[:5]
    odd = [None, [], [None] + good[0][1:], [NAN] + good[0][1:], good[0][1:] + [-INF], good[0][:5]]
    rows = spark.createDataFrame([(i, v, i) for i, v in enumerate(good + odd)], "vec_id long, embedding array<float>, n int")
    got = whitening.whitened_components(rows, "vec_id", "embedding").collect()
    n, deviation, centred, values, turned = exact(good)
    assert len(got) == 8 * n and {r["vec_id"] for r in got} == set(range(n))
    table = np.zeros((n, 8))
    for r in got:
        table[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert (r["n"], r["deviation"]) == (n, deviation[r["vec_id"]])
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9
    wanted = centred @ turned[:, :8] / np.sqrt(values[:8])
    wanted *= np.sign((wanted * table).sum(0))
    assert np.abs(table - wanted).max() < 1e-8


@pytest.mark.parametrize("vectors, components", [
    ([], 0), ([None], 0), ([[1.0, 2.0]] * 4, 0), ([[0.5]], 0), ([[1.0], [2.0]], 1), ([[1.0, 2.0, 0.0], [2.0, 4.0, 0.0], [0.0, 0.0, 0.0]], 1)])
def test_few_or_equal_vectors(spark, vectors, components):
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = whitening.whitened_components(rows, "vec_id", "embedding")
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    found = got.collect()
    assert len(found) == components * len(vectors)
    assert all(r["explained"] == pytest.approx(1.0) for r in found)


@pytest.mark.parametrize("size, rank", [(1, 1), (6, 6), (9, 4), (33, 33)])
def test_rotated_factor_gives_all_eigenvalues(size, rank):
    half = np.random.default_rng(size).normal(size=(size, rank))
    columns = whitening.orthogonal_columns(whitening.pivoted_cholesky(half @ half.T))
    assert columns.shape[1] == rank
    assert np.sort((columns**2).sum(0)) == pytest.approx(np.linalg.eigvalsh(half @ half.T)[-rank:], rel=1e-9)
    assert np.allclose(columns @ columns.T, half @ half.T)
