"""Inputs of the jobs: the sale, listing, feed and spec tables of one folder.

Every job reads its tables from a folder holding ``<name>.parquet`` files and
takes its settings from a named row of ``model_specs``.  The helpers keep the
plans lazy: nothing is read until an action runs, so later filters and
projections still reach the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelcast.sources.tables import read_parquet_table
from parcelcast.spec import JobSpec, load_spec, load_specs

SALES = "home_sales"
LISTINGS = "open_listings"
FEED_LINES = "sale_feed_lines"
SPECS = "model_specs"

DEFAULT_SPEC = "config_default"
INFERRED_SPEC = "notebook_inferred"


def sales(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet_table(spark, root, SALES)


def listings(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet_table(spark, root, LISTINGS)


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet_table(spark, root, FEED_LINES)


def specs_table(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet_table(spark, root, SPECS)


def spec(spark: SparkSession, root: str, spec_id: str = DEFAULT_SPEC) -> JobSpec:
    """The spec row ``spec_id`` of the folder's ``model_specs`` table."""
    return load_spec(specs_table(spark, root), spec_id)


def all_specs(spark: SparkSession, root: str) -> list[JobSpec]:
    return load_specs(specs_table(spark, root))
