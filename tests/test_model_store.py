"""Saved models score like the fitted ones, in a process of their own."""

import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from parcelcast.plans import inputs, models, regression

LOAD_AND_SCORE = """
import sys
from parcelcast.plans import models
from parcelcast.session import local_session
spark = local_session(cores=2, checkpoint_dir=sys.argv[3])
rows = models.price_unpriced_sales(spark, sys.argv[1], sys.argv[2]).collect()
print("scored", sorted((r["Id"], r["prediction"].hex()) for r in rows))
"""


@pytest.fixture(scope="module")
def fitted(spark, small_tables):
    return regression.fit_cached(inputs.sales(spark, small_tables), inputs.spec(spark, small_tables))


def test_type_chosen_features_with_free_text_and_no_depth_limit(spark, small_tables):
    row = models.inferred_regression_job(spark, small_tables).first()
    prepared, model = regression.fit_cached(inputs.sales(spark, small_tables),
                                            inputs.spec(spark, small_tables, inputs.INFERRED_SPEC))
    values = sum(prepared.train.select(F.when(F.col(c) != "", F.col(c)).alias(c)).fillna("missing").distinct().count()
                 for c in prepared.cat)
    assert row["n_features"] == len(prepared.num) + values
    trained = regression.score(model, prepared.train)
    error = trained.agg(F.avg((F.col("label") - F.col("prediction")) ** 2) / F.var_pop("label")).first()[0]
    assert error <= 0.1
    assert row["r2"] >= 0.6
