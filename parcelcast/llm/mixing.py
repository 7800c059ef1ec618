"""Mix sources to target weights: whole documents in hash order, cut at each source's budget."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelcast.llm.distributed import broadcast_if_small, cut_lineage, range_bucket
from parcelcast.sources.tables import read_parquet_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
RANGE_BITS = 11


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Give each source (``_source``, ``_source_size``) its ``_target`` size.

    Sources in code point order, null last, take the weights in turn and share the total size.
    No target exceeds ``max_repeats`` times its source; what lies above is shared again among
    the others by weight. With sources sorted by cap per unit of weight, the common level of
    the uncapped ones is the largest of ``(total - caps so far) / (weight left)``.
    """
    turn = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(turn, F.lit(len(weights))) + 1)
    everything = Window.partitionBy()
    capped_first = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("_source").asc_nulls_last())
    earlier = capped_first.rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda name: F.coalesce(F.sum(name).over(earlier), F.lit(0.0))
    level = (F.sum("_source_size").over(everything) - so_far("_cap")) / \
        (F.sum("_weight").over(everything) - so_far("_weight"))
    return (
        totals.withColumn("_weight", weight)
        .withColumn("_cap", F.col("_source_size") * F.lit(float(max_repeats)))
        .withColumn("_level", level)
        .withColumn("_target", F.least("_cap", F.max("_level").over(everything) * F.col("_weight")))
        .select("_source", "_source_size", "_target")
    )


def mix_sources(docs: DataFrame, size: Column, source: str = "source", key: Sequence[str] = ("doc_id",),
                weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS, seed: int = 42) -> DataFrame:
    """Say how often the mix takes each document: all rows and columns plus three new ones.

    ``copies`` is the number of times a document is taken, ``source_size`` the summed ``size`` of
    its source and ``target`` the size the source should reach in the mix. A source is taken
    whole as often as it fits into its target; the rest comes from a prefix of its documents in
    the order of a seeded hash of ``key``, ending at the document boundary nearest the target.

    Null sources form one source. Rows with equal keys are taken or left together. Rows of size 0
    are taken with their neighbours in hash order; a source of size 0 is not taken. Columns named
    ``copies``, ``source_size`` or ``target`` are replaced. An empty table gives an empty table.
    """
    hashed = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    narrow = cut_lineage(
        docs.select(F.col(source).alias("_source"), hashed.alias("_key"), size.alias("_size"))
        .groupBy("_source", "_key").agg(F.sum("_size").alias("_size"))
    ).withColumn("_range", range_bucket(F.col("_key"), RANGE_BITS))

    ranges = narrow.groupBy("_source", "_range").agg(F.sum("_size").alias("_sum"))
    totals = ranges.groupBy("_source").agg(F.sum("_sum").alias("_source_size"))
    targets = (
        source_targets(totals, weights, max_repeats)
        .withColumn("_whole", F.coalesce(F.floor(F.try_divide("_target", "_source_size")), F.lit(0)))
        .withColumn("_rest", F.col("_target") - F.col("_whole") * F.col("_source_size"))
    )
    targets = cut_lineage(targets)

    # The key range in which each source reaches its budget, and the last key taken there.
    earlier = Window.partitionBy("_of").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    cut_ranges = cut_lineage(
        ranges.withColumnRenamed("_source", "_of")
        .withColumn("_start", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
        .join(broadcast_if_small(targets), F.col("_of").eqNullSafe(F.col("_source")))
        .where((F.col("_start") <= F.col("_rest")) & (F.col("_rest") < F.col("_start") + F.col("_sum")))
        .select("_of", F.col("_range").alias("_cut_range"), "_start", "_rest")
    )
    inside = Window.partitionBy("_of").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    last_keys = (
        narrow.join(broadcast_if_small(cut_ranges),
                    F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_range") == F.col("_cut_range")))
        .withColumn("_before", F.col("_start") + F.coalesce(F.sum("_size").over(inside), F.lit(0)))
        .groupBy(F.col("_of").alias("_cut_of"), "_cut_range")
        .agg(F.max(F.when(2 * (F.col("_rest") - F.col("_before")) >= F.col("_size"), F.col("_key"))).alias("_last"))
    )
    cuts = cut_lineage(
        targets.join(last_keys, F.col("_source").eqNullSafe(F.col("_cut_of")), "left")
        .select("_source", "_source_size", "_target", "_whole", "_cut_range", "_last")
    )

    in_rest = (range_bucket(hashed, RANGE_BITS) < F.col("_cut_range")) | \
        F.coalesce((range_bucket(hashed, RANGE_BITS) == F.col("_cut_range")) & (hashed <= F.col("_last")), F.lit(False))
    copies = F.col("_whole") + F.coalesce(in_rest, F.lit(False)).cast("long")
    kept = [c for c in docs.columns if c not in ("copies", "source_size", "target")]
    return (
        docs.join(broadcast_if_small(cuts), F.col(source).eqNullSafe(F.col("_source")))
        .select(*[F.col(f"`{c}`") for c in kept], copies.cast("int").alias("copies"),
                F.col("_source_size").alias("source_size"), F.col("_target").alias("target"))
    )


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """One row for each copy that the mix takes, without the columns that ``mix_sources`` adds."""
    return (
        mixed.where(F.col("copies") > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .drop("_copy", "copies", "source_size", "target")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the default mix takes from every document."""
    docs = read_parquet_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(docs, F.col("size"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
