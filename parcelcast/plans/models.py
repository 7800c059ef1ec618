"""Model jobs: training, scoring, evaluation and explanation of the forest.

Every report of one spec shares one fit (see :mod:`parcelcast.plans.regression`):
the split, preprocessing and forest are fitted once per table plan and spec
and reused by the metrics, pairs, importances and scoring of new rows.
Outputs that the job hands on (models, predictions, metrics tables) are
written under the session's shared checkpoint folder and returned as read
back, so they outlive the process and any lost executor.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.functions.missing import fill_category
from parcelcast.operators import columns, encoding, forest, metrics, stump
from parcelcast.plans import inputs
from parcelcast.plans.model_store import save_model, score_with
from parcelcast.plans.selection import DEFAULT_SPLIT_SQL
from parcelcast.plans.regression import (LABEL, evaluation, fit_cached, importance_table, prepare_cached,
                                         preprocessing_cached, run_job, score, test_pairs)
from parcelcast.session import work_path
from parcelcast.sources.landed_csv import spread

SUMMARY_SCHEMA = ("spec_id string, status string, n_train bigint, n_test bigint, n_features bigint, "
                  "mse double, r2 double")

# Smallest and largest price among the default spec's test rows.
TARGET_RANGE_SQL = f"""
SELECT CAST(min(SalePrice) AS DOUBLE) AS min_actual, CAST(max(SalePrice) AS DOUBLE) AS max_actual
FROM ({DEFAULT_SPLIT_SQL}) AS split WHERE is_test
"""

# Error of predicting every test price with the mean training price.
MEAN_PRICE_ERROR_SQL = f"""
WITH split AS ({DEFAULT_SPLIT_SQL}),
guess AS (SELECT avg(SalePrice) AS predicted FROM split WHERE NOT is_test),
test AS (SELECT SalePrice AS actual FROM split WHERE is_test)
SELECT count(*) AS n,
       avg((actual - predicted) * (actual - predicted)) AS mse,
       sum((actual - predicted) * (actual - predicted)) AS sse,
       sum((actual - (SELECT avg(actual) FROM test)) * (actual - (SELECT avg(actual) FROM test))) AS sst
FROM test CROSS JOIN guess
"""

MEAN_SQUARED_ERROR_SQL = f"""
SELECT n, mse FROM ({MEAN_PRICE_ERROR_SQL}) AS e
"""

R2_SCORE_SQL = f"""
SELECT n,
       CASE WHEN n = 1 THEN CAST('NaN' AS DOUBLE)
            WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sse / sst END AS r2
FROM ({MEAN_PRICE_ERROR_SQL}) AS e
"""


def _default_fit(spark: SparkSession, root: str, spec_id: str = inputs.DEFAULT_SPEC):
    spec = inputs.spec(spark, root, spec_id)
    return fit_cached(inputs.sales(spark, root), spec)


def forest_train(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """``(tree, depth, n_leaves)`` of the configured forest, which is saved for scoring.

    It goes to ``model_path``, or becomes the latest stored model of its spec.
    """
    _, fitted = _default_fit(spark, root)
    save_model(fitted, model_path)
    return forest.tree_summary(fitted.forest)


def forest_train_full_depth(spark: SparkSession, root: str) -> DataFrame:
    """``(tree, depth, n_leaves)`` of the type-chosen forest without a depth limit."""
    _, fitted = _default_fit(spark, root, inputs.INFERRED_SPEC)
    return forest.tree_summary(fitted.forest)


def price_unpriced_sales(spark: SparkSession, root: str, model_path: str) -> DataFrame:
    """``(Id, prediction)`` of every sale recorded without a price, by the model saved at ``model_path``.

    Only those sales are read. Repeated rows are all priced. The predictions are written and read back.
    """
    price = F.col("SalePrice")
    unpriced = inputs.sales(spark, root).where(price.isNull() | F.isnan(price)).drop("SalePrice")
    path = work_path(spark, "sale_predictions", unique=True)
    score_with(spark, model_path, spread(unpriced)).select("Id", "prediction").write.parquet(path)
    return spark.read.parquet(path)


def score_with_saved_model(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the configured model, then price the unpriced sales with what was saved."""
    _, fitted = _default_fit(spark, root)
    return price_unpriced_sales(spark, root, save_model(fitted, work_path(spark, "handed_on", unique=True)))


def forest_predict(spark: SparkSession, root: str) -> DataFrame:
    """Predictions for the test rows with the target column removed."""
    spec = inputs.spec(spark, root)
    prepared, fitted = _default_fit(spark, root)
    rows = prepared.test.drop(LABEL, "is_test")
    return score(fitted, rows).select(*spec.key_columns, "prediction")


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Impurity importance of every encoded slot, with its name."""
    _, fitted = _default_fit(spark, root)
    return importance_table(fitted)


def top_features(spark: SparkSession, root: str) -> DataFrame:
    """The spec's ``top_n`` most important slots, largest first."""
    spec = inputs.spec(spark, root)
    _, fitted = _default_fit(spark, root)
    return forest.top_features(importance_table(fitted), spec.top_n)


def actual_vs_predicted(spark: SparkSession, root: str) -> DataFrame:
    """``(key, actual, predicted, residual)`` for every test row."""
    prepared, fitted = _default_fit(spark, root)
    return test_pairs(prepared, fitted)


def actual_vs_predicted_grid(spark: SparkSession, root: str) -> DataFrame:
    """Counts of test rows on a 20 by 20 grid over the range of actual prices."""
    return metrics.actual_vs_predicted_grid(actual_vs_predicted(spark, root))


def residuals_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """Held-out ``(Neighborhood, n, mse, bias, mae)`` of the configured forest.

    Shows where the model is weakest: the test rows are scored once and the
    errors grouped by the Neighborhood the row was priced with.
    """
    prepared, fitted = _default_fit(spark, root)
    if "Neighborhood" not in prepared.test.columns:
        raise ValueError("the configured spec does not carry the Neighborhood column")
    scored = score(fitted, prepared.test).withColumn("Neighborhood", fill_category("Neighborhood"))
    return metrics.error_by_group(scored, "Neighborhood", LABEL, "prediction")


def evaluate_model(spark: SparkSession, root: str) -> DataFrame:
    """``(n_test, mse, r2)`` of the fitted default model on the test rows."""
    prepared, fitted = _default_fit(spark, root)
    return evaluation(prepared, fitted).select(F.col("n").alias("n_test"), "mse", "r2")


def stump_train(spark: SparkSession, root: str) -> DataFrame:
    """The exact best depth-1 split of the encoded training rows."""
    prepared, pre = preprocessing_cached(inputs.sales(spark, root), inputs.spec(spark, root))
    train = pre.transform(prepared.train.drop("is_test")).select(encoding.FEATURES, LABEL)
    names = encoding.slot_names(encoding.fitted_layout(pre.stages))
    return stump.best_stump(train, names, encoding.FEATURES, LABEL)


def target_range(spark: SparkSession, root: str) -> DataFrame:
    """Smallest and largest actual price among the test rows."""
    spec = inputs.spec(spark, root)
    prepared = prepare_cached(inputs.sales(spark, root), spec)
    return metrics.target_range(prepared.test, LABEL)


def _mean_price_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Test rows paired with the mean training price as a stand-in prediction."""
    spec = inputs.spec(spark, root)
    prepared = prepare_cached(inputs.sales(spark, root), spec)
    mean = prepared.train.agg(F.avg(LABEL)).first()[0]
    if mean is None:
        raise ValueError("no training rows to average")
    return prepared.test.select(F.col(LABEL).alias("actual"), F.lit(float(mean)).alias("predicted"))


def mean_squared_error(spark: SparkSession, root: str) -> DataFrame:
    """``(n, mse)`` of the mean-training-price predictor on the test rows."""
    return metrics.error_metrics(_mean_price_pairs(spark, root)).select("n", "mse")


def r2_score(spark: SparkSession, root: str) -> DataFrame:
    """``(n, r2)`` of the mean-training-price predictor on the test rows."""
    return metrics.error_metrics(_mean_price_pairs(spark, root)).select("n", "r2")


def run_summary(table: DataFrame, spec) -> DataFrame:
    """The whole job for ``spec``; the importances of the run are computed too."""
    report = run_job(table, spec)
    report.top.count()
    return report.summary


def configured_regression_job(spark: SparkSession, root: str) -> DataFrame:
    """The default spec end to end: one row of held-out metrics."""
    return run_summary(inputs.sales(spark, root), inputs.spec(spark, root))


def inferred_regression_job(spark: SparkSession, root: str) -> DataFrame:
    """Type-chosen features, 100 unlimited-depth trees: one row of metrics."""
    return run_summary(inputs.sales(spark, root), inputs.spec(spark, root, inputs.INFERRED_SPEC))


def spec_regression_runs(spark: SparkSession, root: str) -> DataFrame:
    """One independent run per spec; specs that name an unfit column are reported as failed.

    Specs are checked against the table first (one distributed check over all
    of them); each valid spec is then run on its own.  The metrics table is
    written and returned as read back.
    """
    table = inputs.sales(spark, root)
    checks = columns.spec_validation(spark, table, inputs.specs_table(spark, root))
    bad = {r["spec_id"] for r in checks.where(F.col("status") != "ok").select("spec_id").distinct().collect()}
    parts = []
    for spec in inputs.all_specs(spark, root):
        if spec.spec_id in bad:
            parts.append(spark.createDataFrame([(spec.spec_id, "failed", None, None, None, None, None)],
                                               SUMMARY_SCHEMA))
        else:
            parts.append(run_summary(table, spec).select(F.lit(spec.spec_id).alias("spec_id"), F.lit("ok").alias("status"),
                                                         "n_train", "n_test", "n_features", "mse", "r2"))
    path = work_path(spark, "spec_runs", unique=True)
    reduce(DataFrame.unionByName, parts).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def score_rows(fitted, rows: DataFrame, key: str) -> DataFrame:
    """``(key, prediction)`` for any rows with the model's feature columns."""
    return score(fitted, rows).select(key, "prediction")


def score_open_listings(spark: SparkSession, root: str) -> DataFrame:
    """Every open listing priced by the default model; predictions written."""
    _, fitted = _default_fit(spark, root)
    predictions = score_rows(fitted, spread(inputs.listings(spark, root)), "listing_id")
    path = work_path(spark, "listing_predictions", unique=True)
    predictions.write.parquet(path)
    return spark.read.parquet(path)
