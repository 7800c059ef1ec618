"""Looking up the latest earlier record of a group, as far as it was known at a row's own time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN_DAYS = 30


def with_latest_known(rows: DataFrame, offers: DataFrame, group: str, time: str, known: Column, value: Column,
                      out: str) -> DataFrame:
    """``rows`` with ``out``: the largest ``value`` among the ``offers`` of the same group that were ``known`` before ``time``.

    ``value`` is a struct whose first fields rank the offers. Rows without such an offer get null. Rows and offers run
    through one window in order of time, so that no pairs are made. Each window covers ``SPAN_DAYS`` of a group; what was
    known before comes from the maxima of the earlier spans, so that no task holds a whole group.
    """
    span = lambda moment: F.floor(F.unix_seconds(moment) / (86400 * SPAN_DAYS))
    asks = rows.select(F.col(group).alias("_group"), F.col(time).alias("_at"), F.struct(*rows.columns).alias("_row"))
    gives = offers.select(F.col(group).alias("_group"), known.alias("_at"), value.alias("_value"))
    # What becomes known at the very moment of a row is no earlier record, so rows go first.
    both = asks.unionByName(gives, allowMissingColumns=True).withColumn("_span", span(F.col("_at")))
    inside = Window.partitionBy("_group", "_span").orderBy("_at", F.col("_row").isNull())
    spans = Window.partitionBy("_before").orderBy("_until").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(F.col("_group").alias("_before"), F.col("_span").alias("_until")).agg(F.max("_value").alias("_last")) \
        .withColumn("_last", F.max("_last").over(spans))
    return (
        both.withColumn("_latest", F.max("_value").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("_row").isNotNull())
        .join(carried, F.col("_group").eqNullSafe(F.col("_before")) & F.col("_span").eqNullSafe(F.col("_until")), "left")
        .select("_row.*", F.greatest("_latest", "_last").alias(out)))
