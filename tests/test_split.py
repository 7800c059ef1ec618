import hashlib
import math

import pytest

from parcelcast.operators import split
from parcelcast.operators.split import split_frame


def brute_force_test_ids(rows, seed, test_size):
    """Sort every row by (md5('<seed>:<id>'), id) and take the first k."""
    ranked = sorted(rows, key=lambda r: (hashlib.md5(f"{seed}:{r[0]}".encode()).hexdigest(), r[0]))
    k = math.ceil(test_size * len(rows))
    return sorted(r[0] for r in ranked[:k])


def test_split_matches_brute_force_and_ignores_partitioning(spark):
    # Ids 0..499, with a few ids repeated as identical copies.
    rows = [(i, float(i) * 1.5) for i in range(500)] + [(7, 10.5), (7, 10.5), (123, 184.5)]
    df = spark.createDataFrame(rows, "Id bigint, v double")
    expected = brute_force_test_ids(rows, 42, 0.2)
    for parts in (1, 7):
        flagged = split_frame(df.repartition(parts), ["Id"], 42, 0.2)
        got = sorted(r.Id for r in flagged.where("is_test").collect())
        assert got == expected
        assert flagged.count() == len(rows)


def test_copies_straddling_the_cutoff_are_split_exactly(spark):
    # Ten identical copies of one id and two other ids: k = 4 forces a straddle
    # whenever the repeated id sorts first, and an exact count either way.
    rows = [(5, 1.0)] * 10 + [(1, 2.0), (2, 3.0)]
    df = spark.createDataFrame(rows, "Id bigint, v double")
    for seed in (0, 1, 2, 3):
        flagged = split_frame(df, ["Id"], seed, 0.3)
        assert flagged.where("is_test").count() == math.ceil(0.3 * 12)
        assert flagged.count() == 12


def test_row_count_rules():
    assert split.test_row_count(10, 0.2) == 2
    assert split.test_row_count(11, 0.2) == 3
    assert split.test_row_count(10, 3) == 3
    with pytest.raises(ValueError):
        split.test_row_count(1, 0.5)
    with pytest.raises(ValueError):
        split.test_row_count(10, 0.0)


def test_hot_key_with_a_third_of_the_rows_is_split_exactly(spark):
    # Made-up rows: one id holds a third of the table, spread over partitions.
    rows = [(i, float(i)) for i in range(200)] + [(77, 77.0)] * 100
    df = spark.createDataFrame(rows, "Id bigint, v double").repartition(6)
    ranked = sorted(rows, key=lambda r: (hashlib.md5(f"3:{r[0]}".encode()).hexdigest(), r[0]))
    for test_size in (0.1, 0.35, 0.6):
        k = math.ceil(test_size * len(rows))
        flagged = split_frame(df, ["Id"], 3, test_size)
        got = sorted(r.Id for r in flagged.where("is_test").collect())
        assert got == sorted(r[0] for r in ranked[:k])
        assert flagged.count() == len(rows)
