"""The exact best single split of encoded training rows (a depth-1 tree).

Candidates are all midpoints between adjacent distinct values of every slot.
Work grows with the non-zero entries, not rows times slots: per-slot label
sums are aggregated once, over the entries that sparse vectors hold, and each
slot's zero bucket is the overall total minus its non-zero part.  Prefix sums run over the distinct
values of each slot, which is a window per slot over already-aggregated rows.
The split error is ``Q - S_l²/n_l - S_r²/n_r``; candidates within a relative
``1e-9`` of the smallest error count as tied and go to the smaller slot, then
the smaller threshold.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TIE_TOLERANCE = 1e-9


def nonzero_entries(vector: Column) -> Column:
    """``(slot, v)`` structs of a vector's entries other than zero; a sparse vector is not filled up."""
    held = F.unwrap_udt(vector)
    slots = F.when(held["type"] == 0, held["indices"]).otherwise(F.transform(held["values"], lambda _, i: i))
    return F.filter(F.zip_with(slots, held["values"], lambda i, v: F.struct(i.alias("slot"), v.alias("v"))),
                    lambda e: e["v"] != 0)


def best_stump(encoded: DataFrame, names: list[str], features: str = "features", label: str = "label") -> DataFrame:
    """One row ``(feature_index, feature, threshold, n_left, left_mean,
    n_right, right_mean)``, or no row when no slot has two distinct values."""
    spark = encoded.sparkSession
    y = F.col(label).cast("double")
    rows = encoded.select(F.col(features).alias("x"), y.alias("y"))
    totals = rows.agg(F.count(F.lit(1)).alias("N"), F.sum("y").alias("S"), F.sum(F.col("y") * F.col("y")).alias("Q"))
    t = totals.collect()[0]
    n_all, s_all, q_all = t["N"], t["S"], t["Q"]
    if not n_all:
        return spark.createDataFrame([], _SCHEMA)
    nonzero = (rows.select(F.inline(nonzero_entries(F.col("x"))), "y")
               .groupBy("slot", "v").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("s"))
               .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        found = _best_of(nonzero, len(names), n_all, s_all, q_all)
    finally:
        nonzero.unpersist()
    return spark.createDataFrame([(r[0], names[r[0]], *r[1:]) for r in found], _SCHEMA)


def _best_of(nonzero: DataFrame, n_slots: int, n_all: int, s_all: float, q_all: float) -> list:
    """The best split as a list of one row, or an empty list, from ``(slot, v, n, s)`` of all values but zero."""
    spark = nonzero.sparkSession
    per_slot = nonzero.groupBy("slot").agg(F.sum("n").alias("nz_n"), F.sum("s").alias("nz_s"))
    slots = spark.range(n_slots).select(F.col("id").cast("int").alias("slot"))
    zeros = (slots.join(per_slot, "slot", "left")
             .select("slot", F.lit(0.0).alias("v"),
                     (F.lit(n_all) - F.coalesce("nz_n", F.lit(0))).alias("n"),
                     (F.lit(s_all) - F.coalesce("nz_s", F.lit(0.0))).alias("s"))
             .where(F.col("n") > 0))
    values = nonzero.unionByName(zeros)
    w = Window.partitionBy("slot").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nxt = Window.partitionBy("slot").orderBy("v")
    cum = values.select(
        "slot", "v",
        F.sum("n").over(w).alias("n_l"), F.sum("s").over(w).alias("s_l"),
        F.lead("v").over(nxt).alias("v_next"),
    ).where(F.col("v_next").isNotNull() & (F.col("n_l") < F.lit(n_all)))
    n_l, s_l = F.col("n_l"), F.col("s_l")
    n_r, s_r = F.lit(n_all) - n_l, F.lit(s_all) - s_l
    # Both sides hold rows on every candidate; try_divide keeps the division
    # safe wherever the optimizer evaluates it relative to the filter.
    sse = F.lit(q_all) - F.try_divide(s_l * s_l, n_l) - F.try_divide(s_r * s_r, n_r)
    cands = cum.select("slot", ((F.col("v") + F.col("v_next")) / 2).alias("threshold"),
                       n_l.alias("n_left"), F.try_divide(s_l, n_l).alias("left_mean"),
                       n_r.alias("n_right"), F.try_divide(s_r, n_r).alias("right_mean"), sse.alias("sse"))
    best = cands.agg(F.min("sse").alias("m")).collect()[0]["m"]
    if best is None:
        return []
    bound = best + abs(best) * TIE_TOLERANCE
    top = cands.where(F.col("sse") <= F.lit(bound)).orderBy("slot", "threshold").limit(1)
    return top.select("slot", "threshold", F.col("n_left").cast("bigint"), "left_mean",
                      F.col("n_right").cast("bigint"), "right_mean").collect()


_SCHEMA = ("feature_index int, feature string, threshold double, n_left bigint, left_mean double, "
           "n_right bigint, right_mean double")
