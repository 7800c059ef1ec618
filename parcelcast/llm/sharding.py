"""Cut documents into shards of near-equal bytes, copies of a text always together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.llm.distributed import cut_lineage, range_bucket, running_total
from parcelcast.sources.tables import read_parquet_table

SHARDS = 24
ROW_BYTES = 8
GROUP_BITS = 16


def cuts_within(sizes: np.ndarray, capacity: int) -> list[int]:
    """Greedy cut of ordered sizes: where each new shard starts if none may exceed ``capacity``."""
    ends = np.cumsum(sizes)
    cuts, start, done = [], 0, 0
    while start < len(sizes):
        cuts.append(start)
        start = int(np.searchsorted(ends, done + capacity, side="right"))
        done = int(ends[start - 1])
    return cuts


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Starts of at most ``shards`` contiguous runs whose largest sum is as small as possible."""
    if len(sizes) == 0:
        return []
    low, high = max(int(sizes.max()), -(-int(sizes.sum()) // shards)), int(sizes.sum())
    while low < high:
        middle = (low + high) // 2
        if len(cuts_within(sizes, middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    return cuts_within(sizes, low)


def shard_numbers(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each of the ordered groups.

    A group above an even share of what is left gets a shard of its own, largest first, and these
    shards come last. The others are cut into contiguous runs over the remaining shards.
    """
    own, rest = [], int(sizes.sum())
    for i in np.argsort(-sizes, kind="stable").tolist():
        if int(sizes[i]) * (shards - len(own)) <= rest:
            break
        own.append(i)
        rest -= int(sizes[i])
    others = np.delete(np.arange(len(sizes)), own)
    numbers = np.empty(len(sizes), dtype=np.int64)
    starts = minimax_cuts(sizes[others], shards - len(own))
    numbers[others] = np.searchsorted(starts, np.arange(len(others)), side="right") - 1
    numbers[own] = len(starts) + np.arange(len(own))
    return numbers


def assign_shards(docs: DataFrame, shards: int = SHARDS, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add ``size``, ``text_crc32``, ``shard`` and ``slot`` to the ``key`` column of every document.

    Texts are ordered by hash and fall into ``2 ** 16`` groups that are never cut, so equal texts
    share a shard. The driver sees only the sums of those groups. It gives groups larger than an even
    share a shard each, finds the smallest capacity with which a greedy pass fits the others into the
    remaining shards, and cuts there. ``slot`` numbers the rows of a shard from 0 in the order of a
    hash of ``key``.

    A null text counts as empty. Rows with equal keys keep separate slots. With fewer groups than
    shards, some shards stay empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = cut_lineage(docs.select(
        F.col(key),
        (F.octet_length(whole) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(whole.cast("binary")).alias("text_crc32"),
        range_bucket(F.xxhash64(whole), GROUP_BITS).alias("_group_of"),
        F.xxhash64(F.col(key), F.lit(1)).alias("_order"),
    ))
    groups = rows.groupBy("_group_of").agg(F.sum("size").alias("bytes")).toPandas().sort_values("_group_of")
    names, numbers = groups["_group_of"].to_numpy(), shard_numbers(groups["bytes"].to_numpy(), shards)
    # The number changes at few groups only: where a run starts, and before and after a group with its own shard.
    shard = F.lit(0)
    for i in np.flatnonzero(np.diff(numbers, prepend=0)).tolist():
        shard = F.when(F.col("_group_of") >= int(names[i]), int(numbers[i])).otherwise(shard)
    placed = rows.withColumn("shard", shard.cast("int")).withColumn("_one", F.lit(1))
    return running_total(placed, "shard", "_order", "_one", [key, "text_crc32", "size"], "slot").select(
        key, "size", "text_crc32", "shard", F.col("slot").cast("long"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, text: str = "text", key: str = "doc_id") -> None:
    """Write all columns of ``docs`` under ``path``, one folder ``shard=N`` for each shard, in slot order.

    ``key`` must be unique here, since it ties the rows to their slots.
    """
    placed = assign_shards(docs, shards, text, key).select(F.col(key).alias("_key"), "shard", "slot")
    extra = [c for c in docs.columns if c in ("shard", "slot")]
    (docs.drop(*extra).join(placed, F.col(key) == F.col("_key")).drop("_key")
     .repartition("shard", F.floor(F.col("slot") / 100_000)).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in 24 shards of near-equal bytes."""
    placed = assign_shards(read_parquet_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
