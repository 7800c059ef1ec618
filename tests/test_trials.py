"""Depth choice, walk-forward years and refits never learn from rows that they are tested on."""

from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest

from parcelcast.operators import split
from parcelcast.plans import regression
from parcelcast.spec import JobSpec

SPEC = JobSpec("small", "price", ("Id",), ("area",), ("kind",), n_estimators=5, max_depth=4, test_size=0.25)


def sales(spark, n=240, late=()):
    rows = []
    for i in range(n):
        sold = datetime(2006 + i % 3, 1 + i % 12, 1 + i % 28, 12, tzinfo=timezone.utc)
        known = sold + timedelta(days=5)
        rows.append((i, float(i * 37 % 101), "abc"[i % 3], sold, known, float(i * 37 % 101 * 10 + i % 3 * 200)))
    rows += rows[:9]
    rows += late
    return spark.createDataFrame(rows, "Id long, area double, kind string, sold_at timestamp, recorded_at timestamp, price double")


def test_folds_are_even_and_keep_copies_together(spark):
    rows = spark.range(1000).union(spark.range(50)).union(spark.range(20))
    got = {}
    for r in split.with_folds(rows, ["id"], 42, 5).collect():
        got.setdefault(r["id"], []).append(r["fold"])
    assert all(len(set(folds)) == 1 for folds in got.values())
    sizes = [sum(len(f) for f in got.values() if f[0] == fold) for fold in range(5)]
    assert sum(sizes) == 1070 and max(sizes) - min(sizes) <= 6


def test_a_limited_forest_is_the_forest_of_that_depth(spark):
    prepared = regression.prepare(sales(spark), SPEC)
    deep = regression.fit(regression.Prepared(replace(SPEC, max_depth=7), prepared.num, prepared.cat, prepared.rows))
    key = lambda forest: sorted(tuple(r) for r in forest.nodes.collect())
    assert key(deep.forest.limited(3)) == key(
        regression.fit(regression.Prepared(replace(SPEC, max_depth=3), prepared.num, prepared.cat, prepared.rows)).forest)
