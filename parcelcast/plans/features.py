"""Preprocessing reports: fitted statistics, the encoded layout and encoded rows.

All statistics come from the training rows of the spec's split.  The fitted
chain (median fill, scaling, category fill, indicators, assembly) is shared
with the model jobs, so every report here describes exactly the vectors the
forest is trained on.  Statistics and vocabularies are model-sized; the rows
they are applied to are only ever projected, never gathered.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.functions.missing import fill_category
from parcelcast.operators import encoding, stats
from parcelcast.plans import inputs
from parcelcast.plans.selection import DEFAULT_SPLIT_SQL
from parcelcast.plans.regression import prepare_cached, preprocessing_cached

# Vocabulary tables up to this many entries are broadcast to the row scans.
MAX_BROADCAST_VOCABULARY = 200_000

# Training rows of the default spec, each numeric feature as a double, one
# row per (row, feature) with a usable value, and the feature's list position.
_TRAINING_NUMBERS_SQL = f"""
WITH split AS ({DEFAULT_SPLIT_SQL}),
train AS (SELECT * FROM split WHERE NOT is_test),
listed AS (
    SELECT unnest(num_features) AS feature, generate_subscripts(num_features, 1) AS position
    FROM model_specs WHERE spec_id = 'config_default'
),
pairs AS (
    UNPIVOT (SELECT TRY_CAST(COLUMNS(*) AS DOUBLE) FROM train)
    ON COLUMNS(*) INTO NAME feature VALUE v
)
SELECT feature, position, v FROM pairs JOIN listed USING (feature) WHERE NOT isnan(v)
"""

# Exact training median of each numeric feature of the default spec.
FIT_MEDIANS_SQL = f"""
SELECT feature, CAST(position AS INTEGER) AS position, median(v) AS median
FROM ({_TRAINING_NUMBERS_SQL}) AS t GROUP BY feature, position
"""

# Sorted distinct training values of each categorical feature, gaps filled;
# text compares byte-wise, which is code point order for UTF-8.
FIT_VOCABULARY_SQL = f"""
WITH split AS ({DEFAULT_SPLIT_SQL}),
train AS (SELECT * FROM split WHERE NOT is_test),
listed AS (
    SELECT unnest(cat_features) AS feature FROM model_specs WHERE spec_id = 'config_default'
),
pairs AS (
    UNPIVOT (SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), '') FROM train)
    ON COLUMNS(*) INTO NAME feature VALUE v
),
filled AS (
    SELECT DISTINCT feature, CASE WHEN v = '' THEN 'missing' ELSE v END AS value
    FROM pairs JOIN listed USING (feature)
)
SELECT feature, value,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY value) AS INTEGER) AS position
FROM filled
"""

DRIFT_SCHEMA = ("feature string, train_median double, train_mean double, train_std double, listing_median double, "
                "listing_mean double, listing_std double, mean_shift double, moved boolean")


def _stages(model: PipelineModel) -> list:
    flat = []
    for s in model.stages:
        flat += s.stages if isinstance(s, PipelineModel) else [s]
    return flat


def _stage(model: PipelineModel, kind):
    for s in _stages(model):
        if isinstance(s, kind):
            return s
    return None


def _default(spark: SparkSession, root: str, spec_id: str = inputs.DEFAULT_SPEC):
    spec = inputs.spec(spark, root, spec_id)
    prepared, pre = preprocessing_cached(inputs.sales(spark, root), spec)
    return spec, prepared, pre


def _training_rows(spark: SparkSession, root: str, spec_id: str = inputs.DEFAULT_SPEC) -> tuple:
    spec = inputs.spec(spark, root, spec_id)
    prepared = prepare_cached(inputs.sales(spark, root), spec)
    return prepared, prepared.train


def fit_medians(spark: SparkSession, root: str) -> DataFrame:
    """``(feature, position, median)``: exact training medians in listed order."""
    _, prepared, pre = _default(spark, root)
    imputer = _stage(pre, encoding.MedianImputerModel)
    rows = []
    if imputer is not None:
        for col, median in zip(imputer.getInputCols(), imputer.getMedians()):
            rows.append((col, prepared.num.index(col) + 1, float(median)))
    return spark.createDataFrame(rows, "feature string, position int, median double")


def fit_moments(spark: SparkSession, root: str) -> DataFrame:
    """``(feature, mean, std, scale)`` of the median-filled training values."""
    _, _, pre = _default(spark, root)
    scaler = _stage(pre, encoding.PopulationScalerModel)
    rows = []
    if scaler is not None:
        for col, mean, std, scale in zip(scaler.getInputCols(), scaler.getOrDefault(scaler.means),
                                         scaler.getOrDefault(scaler.stds), scaler.getOrDefault(scaler.scales)):
            rows.append((col[len(encoding.NUM_PREFIX):], float(mean), float(std), float(scale)))
    return spark.createDataFrame(rows, "feature string, mean double, std double, scale double")


def spec_feature_drift(spark: SparkSession, root: str, limit: float = 0.1) -> DataFrame:
    """Median, mean and deviation of each numeric feature in training and in open listings, to see what moved.

    ``mean_shift`` is in units of the training scale; a feature has ``moved`` if that is beyond ``limit`` either
    way, or if no listing has a value. Gaps of the listings are filled with their own median.
    """
    _, _, pre = _default(spark, root)
    imputer, scaler = _stage(pre, encoding.MedianImputerModel), _stage(pre, encoding.PopulationScalerModel)
    if imputer is None:
        return spark.createDataFrame([], DRIFT_SCHEMA)
    features = imputer.getInputCols()
    listings = inputs.listings(spark, root).select(*features)
    medians = stats.exact_medians(listings, features)
    offered = stats.moments(listings, medians)
    trained = zip(imputer.getMedians(), *[scaler.getOrDefault(p) for p in (scaler.means, scaler.stds, scaler.scales)])
    rows = []
    for name, (median, mean, std, scale) in zip(features, trained):
        now_mean, now_std, _ = offered.get(name, (None, None, None))
        shift = None if now_mean is None else (now_mean - mean) / scale
        rows.append((name, median, mean, std, medians[name], now_mean, now_std, shift, shift is None or abs(shift) > limit))
    return spark.createDataFrame(rows, DRIFT_SCHEMA)


def fit_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """``(feature, value, position)``: sorted distinct filled training values."""
    prepared, train = _training_rows(spark, root)
    return stats.vocabulary(train, prepared.cat).select(
        "feature", "value", F.col("position").cast("int").alias("position"))


def approx_fit_medians(spark: SparkSession, root: str) -> DataFrame:
    """``(feature, median)`` from one sketch pass over the training rows."""
    prepared, train = _training_rows(spark, root)
    medians = stats.approx_medians(train, prepared.num)
    rows = [(c, float(m)) for c, m in medians.items() if m is not None]
    return spark.createDataFrame(rows, "feature string, median double")


def approx_vocabulary_sizes(spark: SparkSession, root: str) -> DataFrame:
    """``(column_name, n_distinct)`` for the type-chosen categorical columns."""
    prepared, train = _training_rows(spark, root, inputs.INFERRED_SPEC)
    return stats.approx_vocabulary_sizes(train, prepared.cat)


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Every sale row: key and each numeric feature with gaps filled by the median."""
    spec, _, pre = _default(spark, root)
    imputer = _stage(pre, encoding.MedianImputerModel)
    filled = imputer.transform(inputs.sales(spark, root))
    return filled.select(*spec.key_columns, *[F.col(f"`{o}`").alias(i) for i, o in imputer._pairs()])


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Every sale row: key and each filled numeric feature centred and scaled."""
    spec, _, pre = _default(spark, root)
    imputer = _stage(pre, encoding.MedianImputerModel)
    scaler = _stage(pre, encoding.PopulationScalerModel)
    scaled = scaler.transform(imputer.transform(inputs.sales(spark, root)))
    return scaled.select(*spec.key_columns, *[F.col(f"`{o}`").alias(i[len(encoding.NUM_PREFIX):])
                                              for i, o in scaler._pairs()])


def impute_constant(spark: SparkSession, root: str) -> DataFrame:
    """Every sale row: key and each categorical feature with null and '' as 'missing'."""
    spec = inputs.spec(spark, root)
    return inputs.sales(spark, root).select(
        *spec.key_columns, *[fill_category(c).alias(c) for c in spec.cat_features])


def slot_table(spark: SparkSession, pre: PipelineModel) -> DataFrame:
    """``(feature_index, feature)`` for every slot of the fitted vector."""
    names = encoding.slot_names(encoding.fitted_layout(pre.stages))
    return spark.createDataFrame(list(enumerate(names)), "feature_index int, feature string")


def feature_names(spark: SparkSession, root: str) -> DataFrame:
    """Names of the encoded slots in layout order."""
    _, _, pre = _default(spark, root)
    return slot_table(spark, pre)


def indicator_slots(spark: SparkSession, pre: PipelineModel) -> DataFrame:
    """``(feature, value, slot)`` of every categorical slot of the fitted vector."""
    layout = encoding.fitted_layout(pre.stages)
    rows = [(c, v, i) for i, (kind, c, v) in enumerate(layout) if kind == "cat"]
    return spark.createDataFrame(rows, "feature string, value string, slot int")


def _small(df: DataFrame, n: int) -> DataFrame:
    return F.broadcast(df) if n <= MAX_BROADCAST_VOCABULARY else df


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    """Sparse indicators: one row per sale row and categorical feature whose
    filled value the training vocabulary holds, with the value's slot."""
    spec, _, pre = _default(spark, root)
    slots = indicator_slots(spark, pre)
    n_slots = len([1 for kind, _, _ in encoding.fitted_layout(pre.stages) if kind == "cat"])
    keys = list(spec.key_columns)
    cats = list(spec.cat_features)
    values = inputs.sales(spark, root).select(*keys, *[fill_category(c).alias(c) for c in cats]) \
        .unpivot(keys, cats, "feature", "value")
    return values.join(_small(slots, n_slots), ["feature", "value"]).select(*keys, "feature", "value", "slot")


def _vector_rows(df: DataFrame, *cols) -> DataFrame:
    return df.select(*cols, vector_to_array(F.col(encoding.FEATURES)).alias("features"))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Every sale row: key and its full encoded feature list."""
    spec, _, pre = _default(spark, root)
    return _vector_rows(pre.transform(inputs.sales(spark, root)), *spec.key_columns)


def preprocess_table(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows: key, split side, encoded features and label."""
    spec, prepared, pre = _default(spark, root)
    encoded = _vector_rows(pre.transform(prepared.rows), *spec.key_columns, "is_test", "label")
    return encoded.select(*spec.key_columns, "is_test", "features", "label")


def chain_stages(spark: SparkSession, root: str) -> DataFrame:
    """The fitted chain replayed on the test rows only."""
    spec, prepared, pre = _default(spark, root)
    return _vector_rows(pre.transform(prepared.test), *spec.key_columns)


def transform_listings(spark: SparkSession, root: str) -> DataFrame:
    """Open listings encoded with the preprocessing fitted on sale training rows."""
    _, _, pre = _default(spark, root)
    return _vector_rows(pre.transform(inputs.listings(spark, root)), "listing_id")


def unseen_listing_categories(spark: SparkSession, root: str) -> DataFrame:
    """Listing values per categorical feature that no training row has."""
    prepared, train = _training_rows(spark, root)
    cats = prepared.cat
    seen = stats.category_pairs(train, cats).distinct()
    offered = stats.category_pairs(inputs.listings(spark, root), cats) \
        .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    return offered.join(seen, ["feature", "value"], "left_anti") \
        .select(F.col("feature").alias("column_name"), "value", "n_rows")
