"""The regression job: clean, split, fit preprocessing and forest, evaluate.

``prepare`` turns a sale table and a spec into labelled rows with the split
flag.  ``fit`` fits one ``Pipeline`` (preprocessing stages, then the forest) on
the training rows alone, so no statistic ever sees a test row.  Scoring is a
projection of the fitted stages with no shuffle; metrics are one aggregate.

Fitted models are kept in a small in-process cache keyed by the table's
analysed plan and the spec, so the reports of one job (metrics, pairs,
importances, scoring of new rows) share one fit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.functions.missing import as_double
from parcelcast.operators import columns, encoding, forest, metrics, split
from parcelcast.spec import JobSpec

LABEL = "label"
_MODEL_CACHE: dict = {}
_CACHE_SIZE = 24


@dataclass
class Prepared:
    """Labelled rows of one spec with the split flag ``is_test``."""

    spec: JobSpec
    num: list[str]
    cat: list[str]
    rows: DataFrame  # keys, features, label, is_test

    @property
    def train(self) -> DataFrame:
        return self.rows.where(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("is_test"))


@dataclass
class Fitted:
    """A fitted preprocessing-plus-forest pipeline and the table of its encoded slots."""

    spec: JobSpec
    num: list[str]
    cat: list[str]
    model: PipelineModel
    slots: DataFrame
    n_features: int
    n_train: int

    @property
    def forest(self) -> forest.ForestModel:
        return self.model.stages[-1]


def labelled_rows(table: DataFrame, spec: JobSpec, *more: Column) -> tuple[DataFrame, list[str], list[str]]:
    """The rows with a usable target: keys, features, ``label`` and the columns ``more``; and the features' names."""
    num, cat = columns.feature_columns(table, spec)
    labelled = columns.drop_missing_target(table, spec.target)
    rows = labelled.select(*spec.key_columns, *num, *cat, as_double(spec.target).alias(LABEL), *more)
    return rows, num, cat


def prepare(table: DataFrame, spec: JobSpec) -> Prepared:
    rows, num, cat = labelled_rows(table, spec)
    flagged = split.split_frame(rows, list(spec.key_columns), spec.seed, spec.test_size)
    return Prepared(spec, num, cat, flagged)


def fit_columns(prepared: Prepared) -> PipelineModel:
    """Fit the filling and scaling of single columns on the training rows only."""
    return Pipeline(stages=encoding.column_stages(prepared.num, prepared.cat)).fit(prepared.train)


def fit_preprocessing(prepared: Prepared, columns_model: PipelineModel | None = None) -> PipelineModel:
    """Fit the whole chain up to the feature vector on the training rows only."""
    filled = columns_model or fit_columns(prepared)
    vector = Pipeline(stages=encoding.vector_stages(prepared.num, prepared.cat))
    return PipelineModel([*filled.stages, *vector.fit(filled.transform(prepared.train)).stages])


def fit(prepared: Prepared, columns_model: PipelineModel | None = None) -> Fitted:
    """Fit preprocessing and forest on the training rows only.

    The forest splits on the filled and scaled columns themselves. Its splits are those on the slots of the
    encoded vector, but no vocabulary is gathered, so free text can be a feature.
    """
    spec = prepared.spec
    filled = columns_model or fit_columns(prepared)
    train = filled.transform(prepared.train)
    slots = encoding.slot_table(train, prepared.num, prepared.cat)
    estimator = forest.ForestRegressor(
        numberCols=[encoding.SCALED_PREFIX + c for c in prepared.num],
        categoryCols=[encoding.CAT_PREFIX + c for c in prepared.cat], labelCol=LABEL, rowKeys=list(spec.key_columns),
        numTrees=spec.n_estimators, maxDepth=spec.max_depth, seed=spec.seed,
        hashSeed=forest.separating_seed(slots.where("value is not null").select(F.col("column_name").alias("feature"), "value")))
    model = PipelineModel([*filled.stages, estimator.fit(train)])
    return Fitted(spec, prepared.num, prepared.cat, model, slots, slots.count(), prepared.train.count())


def input_state(table: DataFrame) -> frozenset:
    """Name, length and modification time of every file that ``table`` reads.

    One listing per folder, so that a table rewritten under the same path is seen as new.
    """
    jvm, conf = table.sparkSession._jvm, table.sparkSession._jsc.hadoopConfiguration()
    files = set(table.inputFiles())
    state = set()
    for folder in {f.rsplit("/", 1)[0] for f in files}:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(folder))
        for status in path.getFileSystem(conf).listStatus(path):
            if not status.isDirectory():
                state.add((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return frozenset(state)


def release(value) -> None:
    """Free the executors' copies of persisted rows."""
    if isinstance(value, Prepared):
        value.rows.unpersist()


def _cached(kind: str, table: DataFrame, spec: JobSpec, build):
    """What ``build`` returned earlier for the same plan, spec and input files, or a new result.

    A result for files that have since changed is released first, so that no plan reads its rows.
    """
    key = (kind, table.semanticHash(), spec, id(table.sparkSession))
    state = input_state(table)
    hit = _MODEL_CACHE.get(key)
    if hit is not None and hit[0] == state and hit[1].sameSemantics(table):
        return hit[2]
    if hit is not None:
        release(_MODEL_CACHE.pop(key)[2])
    value = build()
    if len(_MODEL_CACHE) >= _CACHE_SIZE:
        release(_MODEL_CACHE.pop(next(iter(_MODEL_CACHE)))[2])
    _MODEL_CACHE[key] = (state, table, value)
    return value


def _persisted(prepared: Prepared) -> Prepared:
    """The labelled, flagged rows kept on the executors for the job's passes.

    Medians, moments, vocabularies, the forest and every evaluation read
    these rows; without persistence each would re-scan the table and re-hash
    the keys.  The split's cut-off is a literal in the plan, so a lost
    executor's blocks are recomputed from a plain scan and filter.
    """
    cores = prepared.rows.sparkSession.sparkContext.defaultParallelism
    rows = prepared.rows
    if rows.rdd.getNumPartitions() < cores:
        rows = rows.repartition(cores)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    return Prepared(prepared.spec, prepared.num, prepared.cat, rows)


def prepare_cached(table: DataFrame, spec: JobSpec) -> Prepared:
    """``prepare``, reusing the split found earlier for the same plan and spec."""
    return _cached("split", table, spec, lambda: _persisted(prepare(table, spec)))


def columns_cached(table: DataFrame, spec: JobSpec) -> tuple[Prepared, PipelineModel]:
    prepared = prepare_cached(table, spec)
    return prepared, _cached("columns", table, spec, lambda: fit_columns(prepared))


def preprocessing_cached(table: DataFrame, spec: JobSpec) -> tuple[Prepared, PipelineModel]:
    prepared, filled = columns_cached(table, spec)
    return prepared, _cached("pre", table, spec, lambda: fit_preprocessing(prepared, filled))


def fit_cached(table: DataFrame, spec: JobSpec) -> tuple[Prepared, Fitted]:
    """``prepare`` and ``fit``, reusing an earlier fit of the same plan and spec."""
    prepared, filled = columns_cached(table, spec)
    return prepared, _cached("fit", table, spec, lambda: fit(prepared, filled))


def score(fitted: Fitted, rows: DataFrame) -> DataFrame:
    """``rows`` with a ``prediction`` column; needs no target column."""
    return fitted.model.transform(rows)


def test_pairs(prepared: Prepared, fitted: Fitted) -> DataFrame:
    """``(key, actual, predicted, residual)`` for every test row."""
    key = prepared.spec.key_columns[0]
    return metrics.actual_vs_predicted(score(fitted, prepared.test), key, LABEL, "prediction")


def evaluation(prepared: Prepared, fitted: Fitted) -> DataFrame:
    """``(n, mse, r2)`` of the test predictions."""
    return metrics.error_metrics(test_pairs(prepared, fitted), "actual", "predicted")


def job_summary(prepared: Prepared, fitted: Fitted) -> DataFrame:
    """One row ``(n_train, n_test, n_features, mse, r2)``."""
    ev = evaluation(prepared, fitted)
    return ev.select(F.lit(fitted.n_train).cast("bigint").alias("n_train"),
                     F.col("n").cast("bigint").alias("n_test"),
                     F.lit(fitted.n_features).cast("bigint").alias("n_features"),
                     "mse", "r2")


def importance_table(fitted: Fitted) -> DataFrame:
    return forest.importances(fitted.forest, fitted.slots)


@dataclass
class JobReport:
    """Everything one run of the job reports."""

    summary: DataFrame
    pairs: DataFrame
    importances: DataFrame
    top: DataFrame
    fitted: Fitted


def run_job(table: DataFrame, spec: JobSpec) -> JobReport:
    """The whole job for ``spec``: all reports share one fit."""
    prepared, fitted = fit_cached(table, spec)
    imp = importance_table(fitted)
    return JobReport(job_summary(prepared, fitted), test_pairs(prepared, fitted), imp,
                     forest.top_features(imp, spec.top_n), fitted)
