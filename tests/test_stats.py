import math

import numpy as np

from parcelcast.operators import stats


def test_exact_medians_match_numpy_with_gaps(spark):
    nan = float("nan")
    a = [3.0, None, 1.0, nan, 7.0, 5.0, 5.0, -2.5]
    b = [None, None, 4.0, 8.0, None, nan, None, None]
    c = [None] * 8
    df = spark.createDataFrame(list(zip(a, b, c)), "a double, b double, c double")
    got = stats.exact_medians(df, ["a", "b", "c"])

    def med(xs):
        vals = [x for x in xs if x is not None and not math.isnan(x)]
        return float(np.median(vals)) if vals else None

    assert got["a"] == med(a)
    assert got["b"] == med(b) == 6.0
    assert got["c"] is None


def test_exact_medians_on_many_distinct_values(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=20_001).round(6).tolist()
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert stats.exact_medians(df, ["x"])["x"] == float(np.median(values))


def test_vocabulary_fills_gaps_and_orders_by_code_point(spark):
    rows = [("b",), ("B",), (None,), ("",), ("missing",), ("é",), ("é",), (" b",), ("b",)]
    df = spark.createDataFrame(rows, "s string")
    got = [(r.value, r.position) for r in stats.vocabulary(df, ["s"]).orderBy("position").collect()]
    filled = sorted({v if v else "missing" for (v,) in rows})
    assert got == [(v, i + 1) for i, v in enumerate(filled)]


def test_approx_vocabulary_sizes_within_five_percent(spark):
    rows = [(f"v{i % 3000}", f"w{i % 7}" if i % 11 else None) for i in range(12_000)]
    df = spark.createDataFrame(rows, "a string, b string")
    got = {r.column_name: r.n_distinct for r in stats.approx_vocabulary_sizes(df, ["a", "b"]).collect()}
    exact = {"a": 3000, "b": 8}
    for column, n in exact.items():
        assert abs(got[column] - n) <= 0.05 * n
    assert list(got) == ["a", "b"]
