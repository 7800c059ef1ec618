"""Held-out error metrics and the data behind the evaluation charts.

Every metric is one SQL aggregate over the scored rows, with partial
aggregation per task; nothing is collected.  Guards follow the usual
regression conventions: R² is NaN for a single row, and with a constant
actual it is 1.0 for an exact fit and 0.0 otherwise.  ``NULL`` actuals or
predictions raise instead of being skipped, and an empty input raises.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID_BINS = 20


def _checked(col: Column, other: Column) -> Column:
    return F.when(col.isNotNull() & other.isNotNull(), col).otherwise(
        F.raise_error(F.lit("null actual or prediction among evaluated rows")))


def error_metrics(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row ``(n, mse, r2)`` over the scored rows."""
    y = _checked(F.col(actual).cast("double"), F.col(predicted))
    p = F.col(predicted).cast("double")
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((y - p) * (y - p)).alias("sse"),
        F.var_pop(y).alias("vy"),
    )
    n = F.col("n")
    empty = F.raise_error(F.lit("no rows to evaluate"))
    mse = F.when(n == 0, empty).otherwise(F.col("sse") / n)
    sst = F.col("vy") * n
    r2 = (F.when(n == 0, empty)
          .when(n == 1, F.lit(float("nan")))
          .when(sst == 0, F.when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - F.col("sse") / sst))
    return agg.select(n.alias("n"), mse.cast("double").alias("mse"), r2.cast("double").alias("r2"))


def actual_vs_predicted(scored: DataFrame, key: str, actual: str = "label",
                        predicted: str = "prediction") -> DataFrame:
    """``(key, actual, predicted, residual)`` per scored row."""
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    return scored.select(F.col(key), a.alias("actual"), p.alias("predicted"), (a - p).alias("residual"))


def error_by_group(scored: DataFrame, group: str, actual: str = "actual",
                   predicted: str = "predicted") -> DataFrame:
    """``(group, n, mse, bias, mae)`` per value of ``group``, largest ``mse`` first.

    ``bias`` is the mean of ``predicted - actual``, so a positive value means the
    model prices that group too high.  A null group value is its own group.  The
    aggregation is partial per task before the shuffle, so a group holding a
    large share of the rows costs one small buffer per task, not one big task.
    """
    y = _checked(F.col(actual).cast("double"), F.col(predicted))
    d = F.col(predicted).cast("double") - y
    return (scored.groupBy(F.col(group))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(d * d).alias("mse"),
                 F.avg(d).alias("bias"),
                 F.avg(F.abs(d)).alias("mae"))
            .orderBy(F.col("mse").desc(), F.col(group).asc_nulls_first()))


def target_range(rows: DataFrame, actual: str) -> DataFrame:
    """``(min_actual, max_actual)`` over the rows."""
    a = F.col(actual).cast("double")
    return rows.agg(F.min(a).alias("min_actual"), F.max(a).alias("max_actual"))


def _bin(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    width = (hi - lo) / F.lit(bins)
    inner = F.floor((v - lo) / width).cast("int") + F.lit(1)
    return (F.when(v < lo, F.lit(0))
            .when(v > hi, F.lit(bins + 1))
            .when(v == hi, F.lit(bins))
            .otherwise(F.least(inner, F.lit(bins)))).cast("int")


def actual_vs_predicted_grid(pairs: DataFrame, bins: int = GRID_BINS) -> DataFrame:
    """Counts of pairs on an equal-width grid over the range of the actuals.

    Bins 1..``bins`` cover ``[min, max]`` (the maximum in the last bin);
    predictions outside the range go to 0 or ``bins + 1``.  The range is one
    aggregate whose two values become literals, and the grid is a group-by
    with map-side combine over at most ``(bins + 2)²`` cells, so this scales
    to any number of pairs.
    """
    rng = pairs.agg(F.min("actual").alias("lo"), F.max("actual").alias("hi")).collect()[0]
    if rng["lo"] is None:
        raise ValueError("no pairs to place on the grid")
    lo, hi = F.lit(float(rng["lo"])), F.lit(float(rng["hi"]))
    return (pairs.select(_bin(F.col("actual"), lo, hi, bins).alias("actual_bin"),
                         _bin(F.col("predicted"), lo, hi, bins).alias("predicted_bin"))
            .groupBy("actual_bin", "predicted_bin").agg(F.count(F.lit(1)).alias("n_rows")))
