"""Jobs whose result SQL can state, compared with DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from parcelcast.plans import features, models, selection

CASES = [
    (selection.train_test_split, selection.TRAIN_TEST_SPLIT_SQL),
    (selection.drop_missing_target, selection.LABELLED_SALES_SQL),
    (models.target_range, models.TARGET_RANGE_SQL),
    (models.mean_squared_error, models.MEAN_SQUARED_ERROR_SQL),
    (models.r2_score, models.R2_SCORE_SQL),
    (features.fit_medians, features.FIT_MEDIANS_SQL),
    (features.fit_vocabulary, features.FIT_VOCABULARY_SQL),
]


def _canonical(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        # Sums may differ in the last bits with summation order.
        return float(f"{value:.10g}")
    if hasattr(value, "replace") and hasattr(value, "tzinfo"):
        return value.replace(tzinfo=None)
    return value


def _rows(records, columns):
    return sorted((tuple(_canonical(r[c]) for c in columns) for r in records), key=repr)


@pytest.fixture(scope="module")
def con(small_tables):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for name in ("home_sales", "model_specs"):
        c.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(small_tables, name)}.parquet')")
    yield c
    c.close()


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, small_tables, con, job, sql):
    result = job(spark, small_tables)
    expected = con.sql(sql).to_arrow_table().to_pylist()
    columns = result.columns
    assert sorted(columns) == sorted(expected[0].keys()) if expected else True
    got = [r.asDict() for r in result.collect()]
    assert _rows(got, columns) == _rows(expected, columns)
