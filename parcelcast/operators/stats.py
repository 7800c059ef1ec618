"""Statistics fitted on training rows: medians, moments and vocabularies.

Exact medians never gather a column into one task.  Each round runs one
aggregate over all columns at once: it counts the rows below and inside the
current bracket and estimates the distinct values inside it.  Brackets with
few distinct values are resolved exactly from a per-value histogram; the rest
are narrowed with ``percentile_approx`` (a mergeable sketch) around the middle
ranks and counted again.  Each round shrinks a bracket by about the sketch's
accuracy, so a few rounds suffice at any row count, and only bounded
histograms ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelcast.functions.missing import as_double, fill_category
from parcelcast.session import ensure_checkpoint_dir

DISTINCT_LIMIT = 20_000
SKETCH_ACCURACY = 10_000
MAX_ROUNDS = 12


def _in_bracket(v, lo, hi):
    cond = v.isNotNull()
    if lo is not None:
        cond = cond & (v >= F.lit(lo))
    if hi is not None:
        cond = cond & (v <= F.lit(hi))
    return cond


def exact_medians(df: DataFrame, columns, distinct_limit: int = DISTINCT_LIMIT,
                  accuracy: int = SKETCH_ACCURACY) -> dict[str, float | None]:
    """Exact median of each column, ignoring ``NULL`` and NaN.

    An even count averages the two middle values; a column with no values
    maps to ``None``.
    """
    columns = list(columns)
    values = {c: as_double(c) for c in columns}
    lo = {c: None for c in columns}
    hi = {c: None for c in columns}
    total: dict[str, int] = {}
    result: dict[str, float | None] = {}
    pending = list(columns)
    for _ in range(MAX_ROUNDS):
        if not pending:
            break
        aggs = []
        for i, c in enumerate(pending):
            v, inside = values[c], _in_bracket(values[c], lo[c], hi[c])
            aggs += [
                F.count(v).alias(f"n{i}"),
                (F.count_if(v < F.lit(lo[c])) if lo[c] is not None else F.lit(0)).alias(f"b{i}"),
                F.count_if(inside).alias(f"m{i}"),
                F.approx_count_distinct(F.when(inside, v)).alias(f"d{i}"),
            ]
        row = df.agg(*aggs).collect()[0]
        resolve, narrow = [], []
        for i, c in enumerate(pending):
            n = total.setdefault(c, row[f"n{i}"])
            if n == 0:
                result[c] = None
                continue
            below, inside = row[f"b{i}"], row[f"m{i}"]
            r1, r2 = (n - 1) // 2, n // 2
            if not (below <= r1 and r2 < below + inside):
                raise RuntimeError(f"median bracket of {c} lost the middle ranks")
            target = (c, r1 - below, r2 - below)
            (resolve if row[f"d{i}"] <= distinct_limit else narrow).append((target, inside))
        if resolve:
            result.update(_resolve(df, values, lo, hi, [t for t, _ in resolve]))
        if narrow:
            margin = 3.0 / accuracy
            aggs = []
            for i, ((c, a, b), inside) in enumerate(narrow):
                qa = max(0.0, a / inside - margin)
                qb = min(1.0, (b + 1) / inside + margin)
                v = values[c]
                aggs.append(F.percentile_approx(F.when(_in_bracket(v, lo[c], hi[c]), v),
                                                [qa, qb], accuracy).alias(f"q{i}"))
            qrow = df.agg(*aggs).collect()[0]
            for i, ((c, _, _), _) in enumerate(narrow):
                lo[c], hi[c] = qrow[f"q{i}"]
        pending = [t[0][0] for t in narrow]
    if pending:
        raise RuntimeError(f"medians did not converge for {pending}")
    return {c: result[c] for c in columns}


def _resolve(df, values, lo, hi, targets):
    """Exact middle values from per-value counts inside each bracket."""
    parts = []
    for c, _, _ in targets:
        v = values[c]
        parts.append(df.select(F.lit(c).alias("feature"), v.alias("value"))
                     .where(_in_bracket(F.col("value"), lo[c], hi[c])))
    hist = parts[0]
    for p in parts[1:]:
        hist = hist.unionByName(p)
    rows = hist.groupBy("feature", "value").count().orderBy("feature", "value").collect()
    by_feature: dict[str, list] = {}
    for r in rows:
        by_feature.setdefault(r["feature"], []).append((r["value"], r["count"]))
    out = {}
    for c, a, b in targets:
        va = vb = None
        seen = 0
        for value, count in by_feature[c]:
            if va is None and a < seen + count:
                va = value
            if b < seen + count:
                vb = value
                break
            seen += count
        out[c] = (va + vb) / 2.0
    return out


def approx_medians(df: DataFrame, columns, accuracy: int = SKETCH_ACCURACY) -> dict[str, float | None]:
    """Approximate medians from one sketch pass; rank error at most ``1/accuracy``."""
    columns = list(columns)
    row = df.agg(*[F.percentile_approx(as_double(c), 0.5, accuracy).alias(f"q{i}")
                   for i, c in enumerate(columns)]).collect()[0]
    return {c: row[f"q{i}"] for i, c in enumerate(columns)}


def filled_number(col: str, median: float):
    """The column as a double with ``NULL`` and NaN replaced by ``median``."""
    return F.coalesce(as_double(col), F.lit(float(median)))


def moments(df: DataFrame, medians: dict[str, float]) -> dict[str, tuple[float, float, float]]:
    """``column -> (mean, population std, scale)`` of median-filled values.

    The scale is the deviation, or 1.0 when every filled value is equal.
    """
    cols = [c for c, m in medians.items() if m is not None]
    if not cols:
        return {}
    aggs = []
    for i, c in enumerate(cols):
        x = filled_number(c, medians[c])
        aggs += [F.avg(x).alias(f"a{i}"), F.stddev_pop(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs).collect()[0]
    out = {}
    for i, c in enumerate(cols):
        constant = row[f"lo{i}"] == row[f"hi{i}"]
        mean = row[f"lo{i}"] if constant else row[f"a{i}"]
        std = 0.0 if constant else row[f"s{i}"]
        out[c] = (mean, std, 1.0 if constant else std)
    return out


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``position``, counted from 0 in the order of the columns ``order``.

    The rows are sorted by ranges, and each range starts where the one before ends, so that no task holds
    them all. They are kept in the checkpoint folder.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    part, starts, total = F.spark_partition_id(), {}, 0
    for place, n in ranges.groupBy(part.alias("part")).count().orderBy("part").collect():
        starts[place], total = total, total + n
    start = F.lit([starts.get(i, 0) for i in range(max(starts, default=0) + 1)])[part]
    within = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    return ranges.withColumn("position", start + within)


def category_pairs(df: DataFrame, columns) -> DataFrame:
    """``(feature, value)`` per row and categorical column, gaps filled."""
    filled = df.select(*[fill_category(c).alias(c) for c in columns])
    return filled.unpivot([], list(columns), "feature", "value")


def vocabulary(df: DataFrame, columns) -> DataFrame:
    """``(feature, value, position)``: distinct filled values in code point order.

    Deduplication is a hash aggregate with map-side combine; the ranking
    window holds one feature's vocabulary, which is the model's size, not the
    data's.
    """
    distinct = category_pairs(df, columns).distinct()
    w = Window.partitionBy("feature").orderBy("value")
    return distinct.withColumn("position", F.row_number().over(w))


def approx_vocabulary_sizes(df: DataFrame, columns, rsd: float = 0.01) -> DataFrame:
    """``(column_name, n_distinct)`` from HyperLogLog++ sketches, one pass.

    The values are unpivoted to ``(feature, value)`` and sketched per feature:
    one small sketch per group, merged map-side.  A single row of one sketch
    per column would carry every column's registers in one aggregation
    buffer, which at 1% error is tens of thousands of fields.
    """
    columns = list(columns)
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("feature"))
    return (category_pairs(df, columns)
            .groupBy("feature")
            .agg(F.approx_count_distinct("value", rsd).cast("bigint").alias("n_distinct"))
            .orderBy(order)
            .select(F.col("feature").alias("column_name"), "n_distinct"))
