"""Earlier sales against a plain search, price ranges on prices whose spread is known, and reasons of estimates."""

import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelcast.operators.asof import with_latest_known

START = datetime(2006, 1, 1, tzinfo=timezone.utc)


def test_latest_known_record_equals_plain_search(spark):
    rng = random.Random(4)
    moment = lambda: START + timedelta(days=rng.randint(0, 200), hours=rng.choice([0, 0, 12]))
    offers = [(i, rng.choice([1, 1, 1, 2, 3, None]), moment(), moment(), float(i)) for i in range(150)]
    rows = [(i, rng.choice([1, 1, 2, 4, None]), moment()) for i in range(150)]
    rows += rows[:5]
    found = with_latest_known(
        spark.createDataFrame(rows, "id long, parcel long, at timestamp"),
        spark.createDataFrame(offers, "id long, parcel long, sold timestamp, recorded timestamp, price double"),
        "parcel", "at", F.greatest("sold", "recorded"), F.struct("sold", "id", "price"), "last").select("id", "last.price").collect()
    expected = []
    for i, parcel, at in rows:
        known = [(sold, k, price) for k, p, sold, recorded, price in offers if p == parcel and sold < at and recorded < at]
        expected.append((i, max(known)[2] if known else None))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert any(price is None for _, price in expected) and any(price is not None for _, price in expected)
