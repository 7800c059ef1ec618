"""Reading, cleaning and projecting the sale table before any model work.

Each function takes a session and the folder of the tables and returns a lazy
DataFrame.  Column roles are decided on the driver from the schema (a few
hundred names at most); the rows themselves only ever move through Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelcast.operators import columns
from parcelcast.plans import inputs
from parcelcast.plans.regression import prepare_cached
from parcelcast.sources import tables

PREVIEW_ROWS = 5

# Rows of home_sales with a usable price, every column as stored.
LABELLED_SALES_SQL = """
SELECT * FROM home_sales
WHERE SalePrice IS NOT NULL AND NOT isnan(SalePrice)
"""

# The default spec's split of the labelled sale rows: the ceil(test_size * n)
# rows with the smallest (md5('<seed>:<Id>'), Id) are the test side.
DEFAULT_SPLIT_SQL = """
WITH spec AS (
    SELECT seed, test_size FROM model_specs WHERE spec_id = 'config_default'
), labelled AS (
    SELECT * FROM home_sales WHERE SalePrice IS NOT NULL AND NOT isnan(SalePrice)
), ranked AS (
    SELECT l.*,
           row_number() OVER (ORDER BY md5(CAST(s.seed AS VARCHAR) || ':' || CAST(l.Id AS VARCHAR)), l.Id) AS split_rank,
           count(*) OVER () AS n_labelled,
           s.test_size
    FROM labelled l CROSS JOIN spec s
)
SELECT * EXCLUDE (split_rank, n_labelled, test_size),
       split_rank <= ceil(test_size * n_labelled) AS is_test
FROM ranked
"""

# Id and side of every labelled sale row under the default spec.
TRAIN_TEST_SPLIT_SQL = f"""
SELECT Id, is_test FROM ({DEFAULT_SPLIT_SQL}) AS split
"""


def drop_missing_target(spark: SparkSession, root: str) -> DataFrame:
    """Sale rows whose price is neither null nor NaN; feature gaps are kept."""
    spec = inputs.spec(spark, root)
    return columns.drop_missing_target(inputs.sales(spark, root), spec.target)


def select_numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    """The numeric-typed columns schema-driven mode would use, in table order."""
    spec = inputs.spec(spark, root, inputs.INFERRED_SPEC)
    df = inputs.sales(spark, root)
    return df.select(*columns.numeric_columns(df, {spec.target, *spec.key_columns}))


def select_categorical_columns(spark: SparkSession, root: str) -> DataFrame:
    """The string-typed columns schema-driven mode would use, in table order."""
    spec = inputs.spec(spark, root, inputs.INFERRED_SPEC)
    df = inputs.sales(spark, root)
    return df.select(*columns.categorical_columns(df, {spec.target, *spec.key_columns}))


def infer_feature_roles(spark: SparkSession, root: str) -> DataFrame:
    """``(position, column_name, role)`` of every sale column, decided by type."""
    spec = inputs.spec(spark, root, inputs.INFERRED_SPEC)
    return columns.feature_roles(spark, inputs.sales(spark, root), spec)


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """Key, then the default spec's numeric and categorical features as stored."""
    return columns.select_features(inputs.sales(spark, root), inputs.spec(spark, root))


def select_target(spark: SparkSession, root: str) -> DataFrame:
    """Key and target as a double; NaN becomes null."""
    spec = inputs.spec(spark, root)
    return columns.select_target(inputs.sales(spark, root), spec.target, spec.key_columns)


def drop_target_column(spark: SparkSession, root: str) -> DataFrame:
    """Every sale column but the target, after checking that the target exists."""
    spec = inputs.spec(spark, root)
    return columns.drop_target_column(inputs.sales(spark, root), spec.target)


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The sale table read by catalog name, schema as stored."""
    tables.register_tables(spark, root, [inputs.SALES])
    return tables.read_catalog_table(spark, inputs.SALES)


def table_preview(spark: SparkSession, root: str) -> DataFrame:
    """The five sale rows with the smallest key, read by catalog name."""
    return tables.preview_rows(table_scan(spark, root), PREVIEW_ROWS, ["Id"])


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """The five open listings with the smallest listing id."""
    return tables.preview_rows(inputs.listings(spark, root), PREVIEW_ROWS, ["listing_id"])


def spec_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every column each spec names, with ``ok``, ``missing`` or ``wrong_type``."""
    return columns.spec_validation(spark, inputs.sales(spark, root), inputs.specs_table(spark, root))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """``(key, is_test)`` for every labelled sale row under the default spec."""
    spec = inputs.spec(spark, root)
    prepared = prepare_cached(inputs.sales(spark, root), spec)
    return prepared.rows.select(*spec.key_columns, "is_test")


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of features, target, train and test sides."""
    spec = inputs.spec(spark, root)
    prepared = prepare_cached(inputs.sales(spark, root), spec)
    return columns.table_shape(prepared.rows, len(prepared.num), len(prepared.cat))
