"""Building blocks shared by the text operators: running totals, size-checked broadcasts, components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelcast.session import ensure_checkpoint_dir

BROADCAST_ROWS = 100_000
KEY_BITS = 64


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``rows`` rows, else unchanged.

    The caller passes narrow, already computed rows, so that the count is cheap. Beyond the
    bound Spark shuffles both sides of the join and splits skewed keys at run time.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def range_bucket(key: Column, bits: int) -> Column:
    """The leading ``bits`` of a signed 64-bit key; buckets sort as the keys do."""
    return F.shiftright(key, KEY_BITS - bits)


def running_total(rows: DataFrame, group: str, key: str, value: str, ties: list[str], out: str,
                  bits: int = 11) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all earlier rows of the same group.

    Rows are ordered by ``key``, a hash spread evenly over 64 bits, then by ``ties``. Each group
    is cut into ``2 ** bits`` key ranges; their sums give every range its start, and a window
    runs within one range only. No task therefore holds a whole group, however large.
    ``rows`` is read twice, so pass computed rows. Null groups form one group.
    """
    keyed = rows.withColumn("_range", range_bucket(F.col(key), bits))
    before = Window.partitionBy("_group").orderBy("_start_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_start_of"))
        .agg(F.sum(value).alias("_sum"))
        .select("_group", "_start_of", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    )
    within = (
        Window.partitionBy(group, "_range").orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        keyed.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_start_of")))
        .withColumn(out, F.col("_start") + F.col("_within"))
        .drop("_range", "_group", "_start_of", "_start", "_within")
    )


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links ``a``, ``b``: each linked ``node`` with its smallest ``root``.

    Alternating star contraction. Every node first ties its larger neighbours, then its smaller
    ones, to the smallest neighbour, until each component is a star around its smallest node. Links
    are only ever summed up by minima and joins of computed tables, whose hot keys Spark splits.
    """
    edges = cut_lineage(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        edges = _tie_to_smallest(both).where(F.col("a") > F.col("b"))
        edges = cut_lineage(_tie_to_smallest(edges.distinct(), keep_self=True).where(F.col("a") > F.col("b")).distinct())


def _tie_to_smallest(edges: DataFrame, keep_self: bool = False) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` to the smallest of ``a`` and its neighbours.

    Only neighbours larger than ``a`` move, or with ``keep_self`` all of them and ``a`` itself.
    """
    edges = cut_lineage(edges)
    smallest = cut_lineage(edges.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
                           .select("of", F.least("of", "low").alias("low")))
    tied = edges.join(smallest, F.col("a") == F.col("of"))
    if keep_self:
        return tied.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.select("of", "low"))
    return tied.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
