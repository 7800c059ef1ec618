"""Exact, seeded, partition-independent train/test split.

The test side is the ``k = ceil(test_size * n)`` rows with the smallest
``(md5('<seed>:<key>'), key)``; ``k`` is computed in doubles, and an integral
``test_size`` of at least 1 is a row count.  Each row's side depends only on its
own key, so the split does not depend on partitioning, file layout or order.

Finding the cutoff needs no global sort or window: rows are counted per hash
prefix (at most 65,536 groups per level, reduced map-side), the prefix holding
rank ``k`` is refined until it holds few rows, and only that bucket is ranked.
The split then becomes a filter with literal bounds.  Copies of the cutoff key
that straddle it are shared out by per-partition counts, so even a key that
holds a large part of the table is never gathered into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_COL = "__split_hash"
PREFIX_HEX = 4           # hex characters added per refinement level
FINAL_BUCKET_ROWS = 20_000


def split_hash(seed: int, keys) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<key>'`` (composite keys joined by ``:``)."""
    parts = [F.col(k).cast("string") for k in keys]
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *parts))


def test_row_count(n: int, test_size: float) -> int:
    """Rows on the test side; an empty side is an error."""
    if test_size >= 1 and float(test_size).is_integer():
        k = int(test_size)
    elif 0 < test_size < 1:
        k = math.ceil(float(test_size) * float(n))
    else:
        raise ValueError(f"test_size must be in (0, 1) or a row count, got {test_size}")
    if k < 1 or k > n - 1:
        raise ValueError(f"split of {n} rows with test_size={test_size} leaves a side empty")
    return k


def _order_key(keys):
    return [F.col(HASH_COL)] + [F.col(k) for k in keys]


def _key_less(cut, keys) -> Column:
    """(hash, keys) < cut, lexicographically, as one boolean expression."""
    cols = [F.col(HASH_COL)] + [F.col(k) for k in keys]
    vals = list(cut)
    expr = None
    for i in range(len(cols) - 1, -1, -1):
        less = cols[i] < F.lit(vals[i])
        expr = less if expr is None else (less | ((cols[i] == F.lit(vals[i])) & expr))
    return expr


def _key_equal(cut, keys) -> Column:
    cols = [F.col(HASH_COL)] + [F.col(k) for k in keys]
    expr = F.lit(True)
    for c, v in zip(cols, cut):
        expr = expr & (c == F.lit(v))
    return expr


def _prefix_counts(hashed: DataFrame, cond: Column, length: int) -> list:
    """``(prefix, count)`` of the rows matching ``cond``, in prefix order."""
    prefix = F.substring(F.col(HASH_COL), 1, length)
    return (hashed.where(cond).groupBy(prefix.alias("p")).count()
            .orderBy("p").collect())


def find_cutoff(hashed: DataFrame, keys, k: int, first_counts: list | None = None):
    """``(cut, take, copies)``: the k-th smallest ``(hash, keys)``, how many of
    its copies fall on the test side, and how many copies it has.

    The last step counts rows per distinct ``(hash, keys)`` inside the chosen
    bucket, so what reaches the driver is bounded by the bucket's distinct
    keys: a key with a third of all rows is one entry, not a third of the rows.
    """
    cond = F.lit(True)
    remaining = k
    length = 0
    counts = first_counts
    while length < 32:
        length = min(32, length + PREFIX_HEX)
        if counts is None:
            counts = _prefix_counts(hashed, cond, length)
        cum = 0
        chosen = None
        for row in counts:
            if cum + row["count"] >= remaining:
                chosen = row
                break
            cum += row["count"]
        if chosen is None:
            raise ValueError("split cutoff beyond the row count")
        remaining -= cum
        cond = cond & (F.substring(F.col(HASH_COL), 1, length) == F.lit(chosen["p"]))
        counts = None
        if chosen["count"] <= FINAL_BUCKET_ROWS:
            break
    groups = (hashed.where(cond).groupBy(HASH_COL, *keys).count()
              .orderBy(*_order_key(keys)).collect())
    cum = 0
    for row in groups:
        n = row["count"]
        if cum + n >= remaining:
            return tuple(row[c] for c in [HASH_COL, *keys]), remaining - cum, n
        cum += n
    raise ValueError("split cutoff beyond the row count")


def _take_copies(ties: DataFrame, take: int) -> DataFrame:
    """``ties`` (identical copies of one key) with exactly ``take`` flagged.

    Copies are spread over many partitions; each partition's share of the
    test places follows from per-partition counts (one row per partition),
    and a row is flagged by its position inside its partition.  No task ever
    holds more than its own partition of the copies.
    """
    pid = F.spark_partition_id()
    per_part = ties.groupBy(pid.alias("pid")).count().orderBy("pid").collect()
    quota: dict[int, int] = {}
    left = take
    for row in per_part:
        q = min(row["count"], max(0, left))
        quota[row["pid"]] = q
        left -= q
    quota_map = F.create_map(*[x for p, q in quota.items() for x in (F.lit(p), F.lit(q))]) \
        if quota else F.create_map()
    position = F.monotonically_increasing_id() - (pid.cast("long") * F.lit(1 << 33))
    return ties.withColumn("is_test", position < F.coalesce(quota_map[pid], F.lit(0)).cast("long"))


def split_frame(df: DataFrame, keys, seed: int, test_size: float) -> DataFrame:
    """``df`` with a boolean ``is_test`` column marking exactly ``k`` rows."""
    hashed = df.withColumn(HASH_COL, split_hash(seed, keys))
    first = _prefix_counts(hashed, F.lit(True), PREFIX_HEX)
    n = sum(row["count"] for row in first)
    k = test_row_count(n, test_size)
    cut, take, copies = find_cutoff(hashed, keys, k, first)
    equal = _key_equal(cut, keys)
    if take == copies:
        out = hashed.withColumn("is_test", _key_less(cut, keys) | equal)
        return out.drop(HASH_COL)
    # The cutoff key has more copies than test places left: share them out.
    rest = hashed.where(~equal).withColumn("is_test", _key_less(cut, keys))
    ties = _take_copies(hashed.where(equal), take)
    return rest.unionByName(ties).drop(HASH_COL)


def train_test_split(df: DataFrame, keys, seed: int, test_size: float) -> tuple[DataFrame, DataFrame]:
    """``(train, test)`` sides of :func:`split_frame`."""
    flagged = split_frame(df, keys, seed, test_size)
    return flagged.where(~F.col("is_test")).drop("is_test"), flagged.where(F.col("is_test")).drop("is_test")


def with_folds(df: DataFrame, keys, seed: int, folds: int, out: str = "fold") -> DataFrame:
    """``df`` with a fold number from 0, all copies of a key in one fold.

    Folds are ranges of the keys' hashes, cut by the counts of 65,536 hash prefixes, so that their sizes
    differ by a few rows at most, apart from copies.
    """
    prefix = F.substring(split_hash(seed, keys), 1, PREFIX_HEX)
    counts = df.groupBy(prefix.alias("p")).count().orderBy("p").collect()
    total, seen, starts = sum(row["count"] for row in counts), 0, []
    for row in counts:
        if len(starts) + 1 < folds and seen >= total * (len(starts) + 1) / folds:
            starts.append(row["p"])
        seen += row["count"]
    return df.withColumn(out, sum(((prefix >= start).cast("int") for start in starts), F.lit(0)))
