import math

import numpy as np
import pytest

from parcelcast.operators.metrics import error_by_group, error_metrics


def test_error_metrics_match_numpy(spark):
    actual = [100.0, 250.0, 0.0, 75.5, 310.25]
    predicted = [110.0, 240.0, 5.0, 80.0, 300.0]
    df = spark.createDataFrame(list(zip(actual, predicted)), "actual double, predicted double")
    row = error_metrics(df).first()
    y, p = np.array(actual), np.array(predicted)
    sse = float(((y - p) ** 2).sum())
    sst = float(((y - y.mean()) ** 2).sum())
    assert row.n == 5
    assert row.mse == pytest.approx(sse / 5, rel=1e-12)
    assert row.r2 == pytest.approx(1 - sse / sst, rel=1e-12)


def test_error_metrics_edge_rules(spark):
    one = spark.createDataFrame([(3.0, 1.0)], "actual double, predicted double")
    assert math.isnan(error_metrics(one).first().r2)
    flat = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "actual double, predicted double")
    assert error_metrics(flat).first().r2 == 1.0
    off = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "actual double, predicted double")
    assert error_metrics(off).first().r2 == 0.0


def test_error_metrics_reject_nulls_and_empty_input(spark):
    gap = spark.createDataFrame([(1.0, None), (2.0, 2.0)], "actual double, predicted double")
    with pytest.raises(Exception):
        error_metrics(gap).collect()
    empty = spark.createDataFrame([], "actual double, predicted double")
    with pytest.raises(Exception):
        error_metrics(empty).collect()


def test_error_by_group_matches_brute_force(spark):
    rows = [("A", 100.0, 110.0), ("A", 100.0, 110.0), ("A", 50.0, 40.0),
            ("B", 10.0, 10.0), (None, 20.0, 35.0), (None, 5.0, 0.0)]
    df = spark.createDataFrame(rows, "g string, actual double, predicted double")
    got = {r.g: r for r in error_by_group(df, "g").collect()}
    for g in ("A", "B", None):
        d = np.array([p - a for k, a, p in rows if k == g])
        assert got[g].n == len(d)
        assert got[g].mse == pytest.approx(float((d ** 2).mean()), rel=1e-12)
        assert got[g].bias == pytest.approx(float(d.mean()), rel=1e-12)
        assert got[g].mae == pytest.approx(float(np.abs(d).mean()), rel=1e-12)
    order = [r.g for r in error_by_group(df, "g").collect()]
    assert order == [None, "A", "B"]
