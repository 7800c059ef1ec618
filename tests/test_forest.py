"""The forest against an exhaustive search, in both of its growing phases, saved and loaded."""

import numpy as np
import pytest

from parcelcast.operators import forest, trees
from parcelcast.operators.forest import ForestModel, ForestRegressor


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    data = []
    for i in range(220):
        area, kind, remark = float(rng.integers(0, 40)), "abcd"[rng.integers(0, 4)], f"remark {rng.integers(0, 400)}"
        price = area * 10 + {"a": 0, "b": 50, "c": 300, "d": 80}[kind] + float(rng.integers(0, 30))
        data.append((i, area, kind, remark, price))
    return spark.createDataFrame(data, "id long, area double, kind string, remark string, label double").cache()


def exhaustive_tree(rows, depth, node=1):
    """``{node: (column, split value, rows, mean)}`` of the tree with the smallest squared error at each split."""
    labels = [r["label"] for r in rows]
    mean = sum(labels) / len(labels)
    found = {node: (None, None, len(rows), mean)}
    if depth == 0 or len(set(labels)) == 1:
        return found
    areas = sorted({r["area"] for r in rows})
    options = [("area", (a + b) / 2, lambda r, t=(a + b) / 2: r["area"] <= t) for a, b in zip(areas, areas[1:])]
    options += [(c, v, lambda r, c=c, v=v: r[c] == v) for c in ("kind", "remark") for v in {r[c] for r in rows}]
    best = None
    for column, value, test in options:
        sides = [r for r in rows if test(r)], [r for r in rows if not test(r)]
        if all(sides):
            error = sum(sum((r["label"] - sum(q["label"] for q in s) / len(s)) ** 2 for r in s) for s in sides)
            if best is None or error < best[0] - 1e-6:
                best = error, column, value, sides
    if best is None:
        return found
    _, column, value, (left, right) = best
    found[node] = (column, value, len(rows), mean)
    return found | exhaustive_tree(left, depth - 1, 2 * node) | exhaustive_tree(right, depth - 1, 2 * node + 1)


def fit(rows, **options):
    settings = {"numberCols": ["area"], "categoryCols": ["kind", "remark"], "rowKeys": ["id"]} | options
    return ForestRegressor(**settings).fit(rows)


@pytest.mark.parametrize("local_rows", [250_000, 60])
def test_small_tree_equals_exhaustive_search(spark, rows, local_rows):
    model = fit(rows, numTrees=1, maxDepth=3, resample=False, localRows=local_rows)
    values = [r[c] for c in ("kind", "remark") for r in rows.select(c).distinct().collect()]
    named = spark.createDataFrame([(v,) for v in values], "v string")
    text = {r[0]: r[1] for r in named.select(forest.category_hash(named["v"], 0), "v").collect()}
    got = {}
    for r in model.nodes.collect():
        column = [None, "area", "kind", "remark"][r["column"] + 1]
        value = r["threshold"] if column == "area" else text[r["category"]] if column else None
        got[r["node"]] = (column, value, int(r["weight"]), pytest.approx(r["value"], rel=1e-9))
    expected = exhaustive_tree([r.asDict() for r in rows.collect()], 3)
    # Cuts are taken between bins, which lie between the same rows as the midpoints within a node.
    assert {n: e[2:] for n, e in expected.items()} == {n: g[2:] for n, g in got.items()}
    assert {n: e[:2] for n, e in expected.items() if e[0] != "area"} == {n: g[:2] for n, g in got.items() if g[0] != "area"}


def test_both_phases_and_any_partitioning_grow_the_same_forest(rows):
    key = lambda model: sorted(tuple(r) for r in model.nodes.collect())
    plain = key(fit(rows, numTrees=4, maxDepth=5))
    assert key(fit(rows, numTrees=4, maxDepth=5, localRows=50)) == plain
    assert key(fit(rows.repartition(5, "remark"), numTrees=4, maxDepth=5)) == plain


def test_saved_forest_predicts_the_same_and_unseen_values_are_no_category(spark, rows, tmp_path):
    model = fit(rows, numTrees=7, maxDepth=0)
    model.write().save(str(tmp_path / "forest"))
    loaded = ForestModel.load(str(tmp_path / "forest"))
    odd = spark.createDataFrame([(9.0, "new", "never seen"), (1e300, "a", ""), (-5.0, "d", "remark 3")],
                                "area double, kind string, remark string")
    for frame in (rows.drop("label"), odd):
        before = [r["prediction"] for r in model.transform(frame).collect()]
        assert before == [r["prediction"] for r in loaded.transform(frame).collect()]
        assert all(0 <= p <= 800 for p in before)


def test_large_forests_are_walked_in_parts(rows, monkeypatch):
    model = fit(rows, numTrees=6, maxDepth=4)
    whole = [r["prediction"] for r in model.transform(rows).collect()]
    monkeypatch.setattr(forest, "SCORING_NODES", 40)
    model._walkers = None
    assert len(model._tree_groups()) > 1
    assert [r["prediction"] for r in model.transform(rows).collect()] == pytest.approx(whole)


def test_scoring_makes_no_objects_of_nodes_on_the_driver(rows, monkeypatch):
    model = fit(rows, numTrees=3, maxDepth=4)
    expected = [r["prediction"] for r in model.transform(rows).collect()]
    model._walkers = None
    monkeypatch.setattr(type(rows), "toPandas", None)
    monkeypatch.setattr(forest, "SCORING_NODES", 40)
    assert [r["prediction"] for r in model.transform(rows).collect()] == pytest.approx(expected)


def test_constant_target_and_empty_input(spark, rows):
    flat = rows.withColumn("label", rows["label"] * 0 + 7.0)
    for local_rows in (250_000, 50):
        model = fit(flat, numTrees=3, localRows=local_rows)
        assert [(r.depth, r.n_leaves) for r in forest.tree_summary(model).collect()] == [(0, 1)] * 3
        assert {r["prediction"] for r in model.transform(rows).collect()} == {7.0}
    with pytest.raises(ValueError, match="no rows"):
        fit(rows.where("id < 0"))


def test_more_categories_than_any_driver_side_list(spark):
    wide = spark.range(300_000).selectExpr("id", "concat('text ', id) as remark", "if(id % 2 = 0, 'x', 'y') as kind",
                                           "cast(id % 2 as double) * 10 + 1 as label")
    model = ForestRegressor(categoryCols=["remark", "kind"], rowKeys=["id"], numTrees=2, maxDepth=3).fit(wide)
    assert [(r.depth, r.n_leaves) for r in forest.tree_summary(model).collect()] == [(1, 2)] * 2


def test_trees_with_the_same_first_splits_share_their_rows():
    left, right = ((0, 3, True),), ((0, 3, False),)
    jobs = forest.shared_rows({left: [*range(1000)], right: [*range(1000)]}, 32)
    assert len(jobs) == 32
    assert sorted((path, tree) for path, some in jobs for tree in some) == sorted(
        (path, tree) for path in (left, right) for tree in range(1000))


def test_rows_are_copied_for_no_more_tasks_than_cores(spark, rows, monkeypatch):
    jobs, shared_rows = [], forest.shared_rows
    monkeypatch.setattr(forest, "shared_rows", lambda *given: jobs.append(shared_rows(*given)) or jobs[-1])
    model = fit(rows, numTrees=100, maxDepth=3)
    assert len(jobs[0]) <= spark.sparkContext.defaultParallelism
    assert forest.tree_summary(model).count() == 100


def test_nodes_with_more_rows_are_shared_out_to_more_tasks():
    left, right = ((0, 3, True),), ((0, 3, False),)
    jobs = forest.shared_rows({left: [*range(100)], right: [*range(100)]}, 10, {left: 900_000, right: 100_000})
    assert [path for path, _ in jobs] == [right] + [left] * 9
    assert sorted(tree for path, some in jobs if path == left for tree in some) == [*range(100)]


@pytest.mark.parametrize("n", [1, 8, 37])
def test_every_task_has_a_partition_of_its_own(spark, n):
    keys = spark.createDataFrame([(k,) for k in forest.separate_keys(spark, n)], "job int")
    assert [len(part) for part in keys.repartition(n, "job").rdd.glom().collect()] == [1] * n


def test_columns_are_counted_in_few_passes_with_exact_sums():
    rng = np.random.default_rng(3)
    sizes, n = [200, 200, 5, 7, 9, 11, 12, 30, 40, 100], 600_000
    codes = np.array([rng.integers(0, size, n) for size in sizes], dtype=np.uint8)
    cells = trees.Cells(codes, sizes, 2)
    assert len(cells.combined) <= 6
    some = np.sort(rng.choice(n, 50_000, replace=False))
    w, s = rng.integers(0, 4, n).astype(float), rng.integers(-2**31, 2**31, n).astype(float)
    expected = np.concatenate([[np.bincount(c[some], v[some], size) for v in (w, s)] for c, size in zip(codes, sizes)], axis=1)
    assert np.array_equal(cells.sums(some, w[some], s[some]), expected)
    assert np.array_equal(cells.only(some).sums(None, w[some], s[some]), expected)
