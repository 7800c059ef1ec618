"""Tables by path or by catalog name, and repeatable previews.

Reading by name goes through the session catalog, exactly as a remote session
reads a workspace table; the plan stays lazy so that filters and projections
added later still reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_parquet_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def register_tables(spark: SparkSession, root: str, names: Iterable[str]) -> None:
    """Expose ``<root>/<name>.parquet`` files as catalog tables under their names.

    The tables are session-scoped views over the files, so reading them by
    name keeps Parquet pushdown and pruning.
    """
    for name in names:
        read_parquet_table(spark, root, name).createOrReplaceTempView(name)


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of the catalog table ``name``, types as stored."""
    return spark.read.table(name)


def preview_rows(df: DataFrame, n: int, order_by: Iterable[str]) -> DataFrame:
    """The ``n`` rows with the smallest ordering key, in that order.

    Spark plans ``orderBy(...).limit(n)`` as a distributed top-k
    (``TakeOrderedAndProject``): each task keeps its ``n`` best rows and only
    those reach the final merge, so the cost does not grow with the table.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    keys = [F.col(c).asc_nulls_last() for c in order_by]
    return df.orderBy(*keys).limit(n)
