"""Whitening of embeddings: uncorrelated components of variance one, largest variance first.

Spark adds up the sums and the scatter of the centred vectors. What reaches the driver is one square matrix of the
vectors' dimensions, whatever the number of rows. Its pivoted Cholesky factor is rotated by one-sided Jacobi steps
until its columns are orthogonal: their squared norms are the eigenvalues, their directions the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.sources.tables import read_parquet_table

COMPONENTS = 8
# Pivots below this part of the largest are rounding errors of a matrix without full rank.
RANK_TOLERANCE = 1e-13
SWEEPS = 60


class Whitening(NamedTuple):
    """Of ``n`` vectors: their sums, the components as columns, the eigenvalues and the whole variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    variance: float


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.coalesce(F.exists(vector, bad), F.lit(True))


def _added_up(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of a matrix over all vectors: ``of`` gives that of a block, and each task adds up its blocks first."""
    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(of(np.stack(rows["v"])) for rows in batches if len(rows))
        if np.ndim(total):
            for i, line in enumerate(total):
                yield pd.DataFrame({"i": np.int32(i), "j": np.arange(len(line), dtype=np.int32), "x": line})

    cells = vectors.mapInPandas(parts, "i int, j int, x double").groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas()
    out = np.zeros((cells["i"].max() + 1, cells["j"].max() + 1))
    out[cells["i"], cells["j"]] = cells["x"]
    return out


def covariance(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and covariance (divisor: the number) of ``v``. Vectors are centred before they are multiplied."""
    totals = _added_up(vectors, lambda block: np.stack([block.sum(0), np.full(block.shape[1], len(block))]))
    n, sums = int(totals[1, 0]), totals[0]
    mean = sums / n
    return n, sums, _added_up(vectors, lambda block: (block - mean).T @ (block - mean)) / n


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T`` equal to ``matrix``, largest pivots first, with a column for each rank."""
    rest, lower = matrix.copy(), []
    floor = RANK_TOLERANCE * max(np.diag(matrix).max(initial=0.0), 0.0)
    while len(lower) < len(matrix):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= floor:
            break
        lower.append(rest[:, pivot] / np.sqrt(rest[pivot, pivot]))
        rest -= np.outer(lower[-1], lower[-1])
    return np.array(lower).reshape(-1, len(matrix)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; disjoint pairs turn at once."""
    count = factor.shape[1] + factor.shape[1] % 2
    columns = np.zeros((count, factor.shape[0]))
    columns[: factor.shape[1]] = factor.T
    ring = np.arange(count)
    for _ in range(SWEEPS if count else 0):
        largest = 0.0
        for _ in range(count - 1):
            a, b = ring[: count // 2], ring[count // 2:][::-1]
            x, y = columns[a], columns[b]
            xx, yy, xy = (x * x).sum(1), (y * y).sum(1), (x * y).sum(1)
            angle = np.abs(xy) / np.maximum(np.sqrt(xx * yy), 1e-300)
            largest = max(largest, angle.max())
            turn = angle > 1e-16
            ratio = (yy - xx) / np.where(turn, 2 * xy, 1.0)
            t = np.where(turn, np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1.0, ratio)), 0.0)
            c = 1 / np.hypot(1.0, t)
            columns[a], columns[b] = c[:, None] * (x - t[:, None] * y), c[:, None] * (t[:, None] * x + y)
            ring = np.r_[ring[0], ring[-1], ring[1:-1]]
        if largest < 1e-15:
            break
    return columns[: factor.shape[1]].T


def fit_whitening(vectors: DataFrame) -> Whitening:
    """The whitening of the column ``v array<double>`` of equally long, usable vectors, one at least."""
    n, sums, matrix = covariance(vectors)
    columns = orthogonal_columns(pivoted_cholesky(matrix))
    eigenvalues = (columns * columns).sum(0)
    order = np.argsort(-eigenvalues, kind="stable")
    components = columns[:, order] / np.sqrt(eigenvalues[order])
    if len(order):  # The largest entry of each component is positive, so that reruns agree.
        components *= np.sign(components[np.abs(components).argmax(0), np.arange(len(order))])
    return Whitening(n, sums, components, eigenvalues[order], float(np.trace(matrix)))


def whiten(vector: Column, fitted: Whitening, count: int) -> Column:
    """The first ``count`` whitened coordinates of a vector, fewer if the fitted rows span fewer dimensions."""
    mean, turn = fitted.sums / fitted.n, (fitted.components / np.sqrt(fitted.eigenvalues))[:, :count]

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(vectors) - mean) @ turn) if len(vectors) else [], dtype=object)

    return project(vector)


def whitened_components(rows: DataFrame, key: str, vector: str, count: int = COMPONENTS) -> DataFrame:
    """``(key, component, n, deviation, whitened, explained, identity_error)`` of each row and component.

    Entries become whole numbers first, ``floor(1024 * c) + 100000``, so that sums are exact. ``deviation`` is the
    sum of ``(n * x - sum)²`` over the dimensions, null where a long can't hold it. ``explained`` is a component's
    share of the variance, ``identity_error`` how far the covariance of the result is from the identity at most.

    Null vectors and those with null or non-finite entries take no part, nor do vectors of another length than
    most. Repeated rows count each time. No usable rows, or rows that are all equal, give no rows.
    """
    whole = F.transform(F.col(vector), lambda c: F.floor(c.cast("double") * 1024) + 100000)
    usable_rows = rows.where(usable(F.col(vector))).select(F.col(key), whole.alias("x"))
    lengths = usable_rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    kept = usable_rows.where(F.size("x") == (lengths["size"] if lengths else 0))
    names = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    nothing = kept.select(key, F.from_json(F.lit(None).cast("string"), names).alias("r")).select(key, "r.*").limit(0)
    if lengths is None:
        return nothing
    vectors = kept.withColumn("v", F.col("x").cast("array<double>"))
    fitted = fit_whitening(vectors.select("v"))
    count = min(count, len(fitted.eigenvalues))
    if not count:
        return nothing
    projected = vectors.withColumn("w", whiten(F.col("v"), fitted, count))
    _, _, after = covariance(projected.select(F.col("w").alias("v")))
    square = F.zip_with("x", F.lit([int(s) for s in fitted.sums]), lambda x, s: F.try_subtract(F.try_multiply(F.lit(fitted.n), x), s))
    deviation = F.aggregate(square, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    shares = F.lit([float(e) for e in fitted.eigenvalues[:count] / fitted.variance])
    return projected.select(key, deviation.alias("deviation"), F.posexplode("w").alias("place", "whitened")).select(
        key, (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("place")].alias("explained"),
        F.lit(float(np.abs(after - np.eye(count)).max())).alias("identity_error"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """The first whitened components of all embeddings."""
    return whitened_components(read_parquet_table(spark, folder, "embeddings"), "vec_id", "embedding")
