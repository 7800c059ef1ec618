"""Encoded features against values worked out by hand, on small made-up tables."""

import math

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array

from parcelcast.operators import columns, encoding, stats
from parcelcast.plans import regression
from parcelcast.sources.tables import preview_rows
from parcelcast.spec import JobSpec

FIVE = [(1, 5, "A", "X", 10.0), (2, 4, "B", "Y", 20.0), (3, 3, "C", "Z", 30.0), (4, 2, "A", "X", 40.0), (5, 1, "B", "Y", 50.0)]
SPEC = JobSpec("five", "target", ("num1",), ("num1", "num2"), ("cat1", "cat2"))
NUM, CAT = ["num1", "num2"], ["cat1", "cat2"]


def five(spark, rows=FIVE):
    return spark.createDataFrame(rows, "num1 long, num2 long, cat1 string, cat2 string, target double")


def encode(train, rows, num, cat):
    """Slot names and the vectors of ``rows`` in order, with statistics of ``train``."""
    model = Pipeline(stages=[*encoding.column_stages(num, cat), *encoding.vector_stages(num, cat)]).fit(train)
    vectors = [r[0] for r in model.transform(rows).select(vector_to_array("features")).collect()]
    names = encoding.slot_names(encoding.fitted_layout(model.stages))
    filled = Pipeline(stages=encoding.column_stages(num, cat)).fit(train).transform(train)
    slots = encoding.slot_table(filled, num, cat).orderBy("feature_index").collect()
    assert [(r["feature_index"], r["feature"]) for r in slots] == list(enumerate(names))
    return names, vectors


def test_matrix_of_five_rows(spark):
    names, vectors = encode(five(spark), five(spark), NUM, CAT)
    assert names == ["num__num1", "num__num2", "cat__cat1_A", "cat__cat1_B", "cat__cat1_C", "cat__cat2_X", "cat__cat2_Y", "cat__cat2_Z"]
    step = math.sqrt(0.5)
    kinds = [[1, 0, 0], [0, 1, 0], [0, 0, 1], [1, 0, 0], [0, 1, 0]]
    assert vectors == [pytest.approx([(i - 2) * step, (2 - i) * step, *k, *k]) for i, k in enumerate(kinds)]


def test_rows_without_target_teach_nothing(spark):
    for missing in (None, float("nan")):
        rows = [(*r[:4], missing) if r[4] == 30.0 else r for r in FIVE]
        kept, num, cat = regression.labelled_rows(five(spark, rows), SPEC)
        assert kept.count() == 4
        names, vectors = encode(five(spark, [r for r in FIVE if r[4] != 30.0]), five(spark), NUM, CAT)
        assert len(names) == 6 and not any(n.endswith(("_C", "_Z")) for n in names)
        assert vectors[0][0] == pytest.approx(-2 / 1.5811388300841898)
        assert vectors[2] == [0, 0, 0, 0, 0, 0]


@pytest.mark.parametrize("kind, values, median, mean, std", [
    ("long", [1, 2, 3, 4, None], 2.5, 2.5, math.sqrt(1.0)), ("double", [1.0, 2.0, 3.0, 4.0, float("nan")], 2.5, 2.5, math.sqrt(1.0)),
    ("double", [1.0, 2.0, 3.0, 10.0, None], 2.5, 3.7, 3.2186953878862163), ("long", [7, 7, 7], 7.0, 7.0, 0.0)])
def test_medians_and_moments(spark, kind, values, median, mean, std):
    rows = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    medians = stats.exact_medians(rows, ["x"])
    assert medians == {"x": median}
    assert stats.moments(rows, medians)["x"] == pytest.approx((mean, std, std or 1.0))


def test_constant_and_empty_columns(spark):
    train = spark.createDataFrame([(7.0, None, "k")] * 3, "x double, gone double, kind string")
    score = spark.createDataFrame([(7.0, 1.0, "k"), (9.0, 1.0, "k")], train.schema)
    assert encode(train, score, ["x", "gone"], ["kind"]) == (["num__x", "cat__kind_k"], [[0.0, 1.0], [2.0, 1.0]])


def test_gaps_and_unseen_categories(spark):
    kinds = lambda *values: spark.createDataFrame([(v,) for v in values], "kind string")
    names, vectors = encode(kinds("b", "a", "Z", None), kinds("", None, "missing", "Z"), [], ["kind"])
    assert names == ["cat__kind_Z", "cat__kind_a", "cat__kind_b", "cat__kind_missing"]
    assert vectors == [[0, 0, 0, 1]] * 3 + [[1, 0, 0, 0]]
    assert encode(kinds("a", "b"), kinds("new", None, ""), [], ["kind"])[1] == [[0, 0]] * 3


def test_only_numbers(spark):
    assert encode(five(spark), five(spark), ["num2"], [])[0] == ["num__num2"]


def test_projections_and_roles(spark):
    table = five(spark).selectExpr("*", "true as flag", "current_timestamp() as seen")
    assert columns.select_features(table, SPEC).columns == ["num1", *NUM, *CAT]
    with pytest.raises(ValueError, match="gone"):
        columns.select_features(table, JobSpec("x", "target", ("num1",), ("gone",), ()))
    assert columns.numeric_columns(table, {"target"}) == NUM and columns.categorical_columns(table) == CAT
    assert columns.drop_target_column(table, "target").columns == [*NUM, *CAT, "flag", "seen"]
    with pytest.raises(ValueError, match="price"):
        columns.drop_target_column(table, "price")
    assert [tuple(r) for r in columns.select_target(table, "target", ["num1"]).orderBy("num1").collect()] == [(r[0], r[4]) for r in FIVE]
    assert [r["num2"] for r in preview_rows(table, 2, ["num2"]).collect()] == [1, 2]
    split = table.selectExpr("*", "num1 > 3 as is_test")
    assert [tuple(r) for r in columns.table_shape(split, 2, 2).collect()] == [("features", 5, 4), ("target", 5, 1), ("train", 3, 4), ("test", 2, 4)]


def test_reports_of_one_small_run(spark):
    rows = [(i, i % 20, i % 7, "ab"[i % 2], "k", float(i % 20 * 100 + i % 2 * 10)) for i in range(200)]
    table = spark.createDataFrame(rows, "id long, num1 long, num2 long, cat1 string, cat2 string, target double")
    spec = JobSpec("run", "target", ("id",), tuple(NUM), tuple(CAT), n_estimators=8, max_depth=6, top_n=10)
    report = regression.run_job(table, spec)
    summary, pairs = report.summary.first(), report.pairs.collect()
    assert (summary["n_train"], summary["n_test"], summary["n_features"]) == (160, 40, 5)
    assert len(pairs) == 40 and all(r["residual"] == r["actual"] - r["predicted"] for r in pairs)
    mse = sum(r["residual"] ** 2 for r in pairs) / 40
    mean = sum(r["actual"] for r in pairs) / 40
    assert summary["mse"] == pytest.approx(mse)
    assert summary["r2"] == pytest.approx(1 - mse * 40 / sum((r["actual"] - mean) ** 2 for r in pairs))
    assert summary["r2"] > 0.95
    importances = {r["feature"]: r["importance"] for r in report.importances.collect()}
    assert sum(importances.values()) == pytest.approx(1.0) and importances["num__num1"] > 0.95 and importances["cat__cat2_k"] == 0
    top = report.top.orderBy("rank").collect()
    assert len(top) == 5 and top[0]["feature"] == "num__num1"
    assert [r["importance"] for r in top] == sorted(importances.values(), reverse=True)
    flat = regression.run_job(table.withColumn("target", table["target"] * 0 + 3), spec)
    assert {r["importance"] for r in flat.importances.collect()} == {0.0}
    assert flat.summary.first()["r2"] == 1.0
