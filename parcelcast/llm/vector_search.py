"""Approximate nearest neighbours by a forest of sorted hash strings."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelcast.llm.distributed import cut_lineage
from parcelcast.sources.tables import read_parquet_table

NEAREST = 20
TREES = 128
HASH_BITS = 24
CANDIDATES = 0.35
MIN_CANDIDATES = 1000
BLOCK_ROWS = 1 << 14
BLOCK_QUERIES = 1 << 12


class HashForest:
    """Trees over one block of vectors, each a sorted array of hash strings.

    A hash string holds the sides of ``HASH_BITS`` random planes on which a vector lies. An extra
    coordinate brings all indexed vectors to equal length, so that near in angle means a large
    inner product.
    """

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 42):
        self.vectors = vectors
        self.trees = trees
        norms = (vectors ** 2).sum(axis=1)
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(norms.max() - norms, 0.0))]).astype(np.float32)
        self.planes = np.random.default_rng(seed).standard_normal(
            (trees, lifted.shape[1], HASH_BITS)).astype(np.float32)
        self.order, self.keys = [], []
        for tree in range(trees):
            strings = self.strings(lifted, tree)
            order = np.argsort(strings, kind="stable").astype(np.int32)
            self.order.append(order)
            self.keys.append(strings[order])

    def strings(self, lifted: np.ndarray, tree: int) -> np.ndarray:
        return (lifted @ self.planes[tree] > 0) @ (1 << np.arange(HASH_BITS, dtype=np.int32))

    def candidates(self, queries: np.ndarray, wanted: int):
        """Yield for each query the rows under its longest prefixes, at least ``wanted`` of them.

        All trees start at the deepest level with a match and go up together, one bit at a time,
        until their subtrees hold enough different rows. The root holds all rows.
        """
        lifted = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        low = np.empty((HASH_BITS + 1, len(queries), self.trees), dtype=np.int32)
        high = np.empty_like(low)
        for tree in range(self.trees):
            strings = self.strings(lifted, tree)
            for up in range(HASH_BITS + 1):
                low[up, :, tree] = np.searchsorted(self.keys[tree], strings >> up << up)
                high[up, :, tree] = np.searchsorted(self.keys[tree], (strings >> up) + 1 << up)
        held = (high - low).sum(axis=2)
        for i in range(len(queries)):
            seen = np.zeros(len(self.vectors), dtype=bool)
            for up in range(int(np.argmax(held[:, i] >= wanted)), HASH_BITS + 1):
                for tree in range(self.trees):
                    seen[self.order[tree][low[up, i, tree]:high[up, i, tree]]] = True
                found = np.flatnonzero(seen)
                if len(found) >= wanted:
                    break
            yield found


def nearest_in_block(rows: pd.DataFrame, queries: pd.DataFrame, nearest: int, share: float) -> pd.DataFrame:
    """The best rows of one block for each query, scored on the original vectors in double precision."""
    found = []
    if len(rows) and len(queries):
        ids = rows["id"].to_numpy()
        vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
        wanted = min(len(ids), max(math.ceil(share * len(ids)), MIN_CANDIDATES, nearest))
        for query, vector, near in zip(queries["id"], asked, HashForest(vectors).candidates(asked, wanted)):
            near = near[ids[near] != query]
            rough = vectors[near] @ vector
            if len(near) > nearest:
                # Rows level with the last place stay in until the exact scores and ids decide.
                last = np.partition(rough, -nearest)[-nearest]
                near = near[rough >= last - 1e-9 * max(1.0, abs(last))]
            scores = (vectors[near] * vector).sum(axis=1)
            best = np.lexsort((ids[near], -scores))[:nearest]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": scores[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_vectors(vectors: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding",
                    nearest: int = NEAREST, share: float = CANDIDATES) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the nearest rows for every row where ``is_query`` holds.

    All rows are indexed, dealt by hash into blocks of about ``BLOCK_ROWS``, each with a forest of
    its own. Queries visit every block in chunks of ``BLOCK_QUERIES``; a block scores at least
    ``share`` of its rows (and ``MIN_CANDIDATES``) for a query, those with the longest common hash
    prefixes. Raise ``share``
    for data without clusters, lower it for clustered data.

    Nearness is the inner product, ties go to the smaller id. A row is no neighbour of a query with
    its own id. Vectors that are null, zero or empty, or hold null or non-finite numbers take no
    part, nor do rows with a null id; vectors of different lengths are never compared. Repeated rows
    count once. Fewer rows than ``nearest`` give shorter lists.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    sound = F.col(key).isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)
    rows = cut_lineage(
        vectors.where(sound)
        .groupBy(F.col(key).alias("id"), F.col(vector).alias("vector"), F.size(vector).alias("length"))
        .agg(F.max(is_query).alias("query")))
    blocks, chunks = (max(1, math.ceil(n / size)) for n, size in zip(
        rows.agg(F.count("*"), F.count_if("query")).first(), (BLOCK_ROWS, BLOCK_QUERIES)))
    dealt = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = rows.select("id", "vector", "length", dealt(blocks, 1).alias("block")).withColumn("chunk", every(chunks))
    asked = rows.where("query").select("id", "vector", "length", dealt(chunks, 2).alias("chunk")) \
        .withColumn("block", every(blocks))
    place = ["length", "block", "chunk"]
    found = index.groupBy(*place).cogroup(asked.groupBy(*place)).applyInPandas(
        lambda a, b: nearest_in_block(a, b, nearest, share), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(read_parquet_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
