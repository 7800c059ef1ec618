import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from parcelcast.operators.stump import best_stump, nonzero_entries


def brute_force(X, y):
    best = None
    for j in range(X.shape[1]):
        values = np.unique(X[:, j])
        for a, b in zip(values[:-1], values[1:]):
            t = (a + b) / 2
            left, right = y[X[:, j] <= t], y[X[:, j] > t]
            sse = ((left - left.mean()) ** 2).sum() + ((right - right.mean()) ** 2).sum()
            if best is None or sse < best[0] - 1e-9 * abs(best[0]):
                best = (sse, j, t, len(left), left.mean(), len(right), right.mean())
    return best


def test_best_stump_matches_brute_force_on_sparse_rows(spark):
    rng = np.random.default_rng(11)
    n = 300
    numeric = rng.normal(size=(n, 2)).round(2)
    onehot = np.eye(4)[rng.integers(0, 4, n)]
    X = np.hstack([numeric, onehot])
    y = 3.0 * numeric[:, 0] + 5.0 * onehot[:, 2] + rng.normal(scale=0.1, size=n)
    rows = [(Vectors.sparse(6, {j: float(v) for j, v in enumerate(x) if v != 0}), float(t)) for x, t in zip(X, y)]
    df = spark.createDataFrame(rows, ["features", "label"])
    names = ["a", "b", "c0", "c1", "c2", "c3"]
    got = best_stump(df, names).first()
    _, j, t, n_left, left_mean, n_right, right_mean = brute_force(X, y)
    assert got.feature_index == j and got.feature == names[j]
    assert got.threshold == pytest.approx(t)
    assert (got.n_left, got.n_right) == (n_left, n_right)
    assert got.left_mean == pytest.approx(left_mean)
    assert got.right_mean == pytest.approx(right_mean)


def test_best_stump_without_any_split_is_empty(spark):
    df = spark.createDataFrame([(Vectors.dense([1.0, 0.0]), 2.0)] * 3, ["features", "label"])
    assert best_stump(df, ["a", "b"]).count() == 0


def test_sparse_vectors_are_read_without_filling_them_up(spark):
    # An array of all two billion slots would not fit into memory.
    wide = Vectors.sparse(2_000_000_000, {3: 1.5, 7: 0.0, 1_999_999_999: -2.0})
    df = spark.createDataFrame([(wide,), (Vectors.dense([0.0, 4.0]),), (Vectors.dense([]),)], ["features"])
    got = [[tuple(e) for e in r[0]] for r in df.select(nonzero_entries(df["features"])).collect()]
    assert got == [[(3, 1.5), (1_999_999_999, -2.0)], [(1, 4.0)], []]
