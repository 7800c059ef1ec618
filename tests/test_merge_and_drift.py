"""Merging landed records into the sale table, and comparing listings with training rows, on made-up tables."""

import pytest

from parcelcast.plans import features
from parcelcast.spec import JobSpec

SPEC = JobSpec("small", "price", ("Id",), ("area",), ("kind",))
TABLE = "Id long, area long, kind string, month int, price double"
LANDED = "file_name string, line_no long, Id long, area double, kind string, month int, price long"


@pytest.fixture
def folder(spark, tmp_path):
    sales = [(i, float(v), "k", 100.0 + i) for i, v in enumerate([1, 1, 2, 3, 3, 8, 8, 8, 9, 10])]
    spark.createDataFrame(sales, "Id long, area double, kind string, price double").withColumnRenamed("price", "SalePrice") \
        .selectExpr("*", "5L as flat").write.parquet(str(tmp_path / "home_sales.parquet"))
    spark.createDataFrame([(1, 4.0, None), (2, None, None), (3, float("nan"), None), (4, 7.0, None)],
                          "listing_id long, area double, flat long").write.parquet(str(tmp_path / "open_listings.parquet"))
    spark.createDataFrame([("config_default", "SalePrice", ["Id"], ["area", "flat"], ["kind"], 3, 2, 0.2, 42, 3)], (
        "spec_id string, target string, key_columns array<string>, num_features array<string>, cat_features array<string>, "
        "n_estimators long, max_depth long, test_size double, seed long, top_n long")).write.parquet(str(tmp_path / "model_specs.parquet"))
    return str(tmp_path)


def test_drift_of_listings(spark, folder):
    rows = {r["feature"]: r for r in features.spec_feature_drift(spark, folder).collect()}
    area, flat = rows["area"], rows["flat"]
    # Two gaps take the median 5.5 of 4 and 7.
    assert (area["listing_median"], area["listing_mean"]) == (5.5, 5.5)
    assert area["listing_std"] == pytest.approx((2 * 1.5**2 / 4) ** 0.5)
    assert area["mean_shift"] == pytest.approx((5.5 - area["train_mean"]) / area["train_std"])
    assert area["moved"] == (abs(area["mean_shift"]) > 0.1)
    assert (flat["train_median"], flat["train_mean"], flat["train_std"]) == (5.0, 5.0, 0.0)
    assert (flat["listing_median"], flat["listing_mean"], flat["mean_shift"], flat["moved"]) == (None, None, None, True)
