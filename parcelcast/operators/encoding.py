"""Preprocessing stages that compose with ``pyspark.ml``.

Numeric branch: :class:`MedianImputer` then :class:`PopulationScaler`.
Categorical branch: :class:`CategoryFiller`, :class:`VocabularyIndexer` (which
fits to a built-in ``StringIndexerModel``) and the built-in ``OneHotEncoder``.
:class:`SlotAssembler` fits to a built-in ``VectorAssembler`` over the columns
the fitted branches produced.

Each estimator learns from the rows it is fitted on and stores what it learned
as ``Param`` values; transforms are single ``select`` projections of column
expressions with the statistics as literals, so they stay inside whole-stage
code generation and scoring needs no shuffle.  Fitted Python stages persist
with the default params writer, so a fitted pipeline can be saved and loaded.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.functions.missing import MISSING_CATEGORY, fill_category
from parcelcast.operators import stats

NUM_PREFIX = "__num__"
SCALED_PREFIX = "__scaled__"
CAT_PREFIX = "__cat__"
INDEX_PREFIX = "__idx__"
ONEHOT_PREFIX = "__ohe__"
FEATURES = "features"

MAX_VOCABULARY = 250_000


def _replace(dataset: DataFrame, new_cols: dict) -> DataFrame:
    """One projection: existing columns kept (or replaced), new ones appended."""
    keep = [F.col(f"`{c}`") if c not in new_cols else new_cols.pop(c).alias(c) for c in dataset.columns]
    return dataset.select(*keep, *[e.alias(n) for n, e in new_cols.items()])


class _Cols(HasInputCols, HasOutputCols):
    def _pairs(self):
        return list(zip(self.getInputCols(), self.getOutputCols()))


class MedianImputer(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Fills ``NULL`` and NaN with each column's exact training median.

    Columns with no training value are dropped from the fitted model and from
    every later step.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "MedianImputerModel":
        medians = stats.exact_medians(dataset, self.getInputCols())
        kept = [(i, o) for i, o in self._pairs() if medians[i] is not None]
        return MedianImputerModel(inputCols=[i for i, _ in kept], outputCols=[o for _, o in kept],
                                  medians=[float(medians[i]) for i, _ in kept])


class MedianImputerModel(Model, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    medians = Param(Params._dummy(), "medians", "training median per input column",
                    typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, medians=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def getMedians(self):
        return self.getOrDefault(self.medians)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        new = {o: stats.filled_number(i, m) for (i, o), m in zip(self._pairs(), self.getMedians())}
        return _replace(dataset, new)


class PopulationScaler(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Centres and divides by the population deviation of the training rows.

    A constant column gets scale 1.  Input columns an earlier stage dropped
    (no training values) are skipped.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "PopulationScalerModel":
        present = [(i, o) for i, o in self._pairs() if i in dataset.columns]
        # Inputs are already filled, so the median step of moments is a no-op.
        m = stats.moments(dataset, {i: 0.0 for i, _ in present})
        return PopulationScalerModel(
            inputCols=[i for i, _ in present], outputCols=[o for _, o in present],
            means=[m[i][0] for i, _ in present], stds=[m[i][1] for i, _ in present],
            scales=[m[i][2] for i, _ in present])


class PopulationScalerModel(Model, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "training means", typeConverter=TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "training population deviations", typeConverter=TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "divisors", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, means=None, stds=None, scales=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        new = {}
        for (i, o), mean, scale in zip(self._pairs(), self.getOrDefault(self.means), self.getOrDefault(self.scales)):
            new[o] = (F.col(f"`{i}`").cast("double") - F.lit(mean)) / F.lit(scale)
        return _replace(dataset, new)


class CategoryFiller(Transformer, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Turns ``NULL`` and ``''`` into one fill category; other text is exact."""

    fillValue = Param(Params._dummy(), "fillValue", "category for gaps", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, fillValue=MISSING_CATEGORY):
        super().__init__()
        self._setDefault(fillValue=MISSING_CATEGORY)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fill = self.getOrDefault(self.fillValue)
        return _replace(dataset, {o: fill_category(F.col(f"`{i}`"), fill) for i, o in self._pairs()})


class VocabularyIndexer(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Learns each column's sorted distinct values and fits to built-in
    ``StringIndexerModel`` stages that send unseen values to an extra last index.

    Values are ordered by Unicode code point (Spark's binary string order).
    """

    maxVocabulary = Param(Params._dummy(), "maxVocabulary", "largest total vocabulary accepted",
                          typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, maxVocabulary=MAX_VOCABULARY):
        super().__init__()
        self._setDefault(maxVocabulary=MAX_VOCABULARY)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        cols = self.getInputCols()
        limit = self.getOrDefault(self.maxVocabulary)
        vocab = dataset.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(cols)]) \
            .unpivot([], [f"c{i}" for i in range(len(cols))], "feature", "value").distinct()
        rows = vocab.limit(limit + 1).collect()
        if len(rows) > limit:
            raise ValueError(f"vocabulary exceeds {limit} values; choose fewer or coarser categorical columns")
        labels = [[] for _ in cols]
        for r in rows:
            labels[int(r["feature"][1:])].append(r["value"])
        # One built-in indexer per column: each looks values up in a hash map.
        return PipelineModel([
            StringIndexerModel.from_labels(sorted(ls, key=lambda s: s.encode("utf-8")),
                                           inputCol=i, outputCol=o, handleInvalid="keep")
            for ls, i, o in zip(labels, cols, self.getOutputCols())])


class SlotAssembler(Estimator, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fits to a ``VectorAssembler`` over the input columns that exist."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> VectorAssembler:
        present = [c for c in self.getInputCols() if c in dataset.columns]
        if not present:
            raise ValueError("no feature columns to assemble")
        return VectorAssembler(inputCols=present, outputCol=self.getOutputCol(), handleInvalid="error")


def column_stages(num: list[str], cat: list[str]) -> list:
    """Unfitted stages that fill and scale the numbers and fill the categories, each in its own column."""
    stages = []
    if num:
        filled = [NUM_PREFIX + c for c in num]
        stages += [MedianImputer(inputCols=list(num), outputCols=filled),
                   PopulationScaler(inputCols=filled, outputCols=[SCALED_PREFIX + c for c in num])]
    if cat:
        stages.append(CategoryFiller(inputCols=list(cat), outputCols=[CAT_PREFIX + c for c in cat]))
    return stages


def vector_stages(num: list[str], cat: list[str]) -> list:
    """Unfitted stages that turn the columns of :func:`column_stages` into ``features``: numeric slots first,
    then a block of indicators for each category column."""
    filled, idx, ohe = ([p + c for c in cat] for p in (CAT_PREFIX, INDEX_PREFIX, ONEHOT_PREFIX))
    indicators = [VocabularyIndexer(inputCols=filled, outputCols=idx),
                  OneHotEncoder(inputCols=idx, outputCols=ohe, dropLast=True, handleInvalid="error")] if cat else []
    return [*indicators, SlotAssembler(inputCols=[SCALED_PREFIX + c for c in num] + ohe, outputCol=FEATURES)]


def slot_table(filled: DataFrame, num: list[str], cat: list[str]) -> DataFrame:
    """``(feature_index, feature, column_name, value)`` of every slot that the training rows ``filled`` give.

    ``column_name`` is the filled or scaled column, and ``value`` is null for numbers. Slots stand as in the
    feature vector. Values are sorted and numbered in Spark, so that a column may hold any number of them.
    """
    spark = filled.sparkSession
    numbers = [SCALED_PREFIX + c for c in num if SCALED_PREFIX + c in filled.columns]
    head = spark.createDataFrame([(i, f"num__{c[len(SCALED_PREFIX):]}", c, None) for i, c in enumerate(numbers)],
                                 "feature_index int, feature string, column_name string, value string")
    if not cat:
        return head
    pairs = filled.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("place"), F.col(f"`{CAT_PREFIX}{c}`").alias("value")) for i, c in enumerate(cat)
    ])).alias("pair")).select("pair.*").distinct()
    name = F.lit(list(cat))[F.col("place")]
    return head.union(stats.numbered(pairs, "place", "value").select(
        (F.col("position") + len(numbers)).cast("int"), F.concat(F.lit("cat__"), name, F.lit("_"), F.col("value")),
        F.concat(F.lit(CAT_PREFIX), name), "value"))


def fitted_layout(stages) -> list[tuple[str, str, str | None]]:
    """Slots of the assembled vector as ``(kind, column, value)``, in order.

    ``kind`` is ``'num'`` (value ``None``) or ``'cat'``; derived from the fitted
    stages, so it always matches the vector the model was trained on.
    """
    labels: dict[str, list[str]] = {}
    assembler = None
    flat = []
    for s in stages:
        flat += s.stages if isinstance(s, PipelineModel) else [s]
    for s in flat:
        if isinstance(s, StringIndexerModel):
            labels[s.getInputCol()[len(CAT_PREFIX):]] = list(s.labels)
        if isinstance(s, VectorAssembler) and s.getOutputCol() == FEATURES:
            assembler = s
    if assembler is None:
        raise ValueError("stages hold no fitted feature assembler")
    slots = []
    for col in assembler.getInputCols():
        if col.startswith(SCALED_PREFIX):
            slots.append(("num", col[len(SCALED_PREFIX):], None))
        elif col.startswith(ONEHOT_PREFIX):
            name = col[len(ONEHOT_PREFIX):]
            slots += [("cat", name, v) for v in labels[name]]
        else:
            slots.append(("num", col, None))
    return slots


def slot_names(layout) -> list[str]:
    """Names ``num__<column>`` and ``cat__<column>_<value>`` in slot order."""
    return [f"num__{c}" if kind == "num" else f"cat__{c}_{v}" for kind, c, v in layout]
