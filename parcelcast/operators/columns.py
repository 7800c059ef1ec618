"""Projections and filters that give columns their roles.

Roles come from a spec (listed features) or from column types (schema-driven
mode).  Name checks happen on the driver against the schema before any job
runs, because Spark silently ignores unknown names in ``drop``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelcast.functions.missing import as_double
from parcelcast.spec import JobSpec

NUMERIC = "numeric"
CATEGORICAL = "categorical"
TARGET = "target"
KEY = "key"
EXCLUDED = "excluded"


def require_columns(df: DataFrame, names, what: str = "column") -> None:
    """Fail unless every name is a column of ``df`` (exact, case-sensitive)."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"unknown {what}(s): {missing}")


def drop_missing_target(df: DataFrame, target: str) -> DataFrame:
    """Rows whose target is neither ``NULL`` nor NaN; all columns unchanged.

    The explicit ``IS NOT NULL`` reaches the Parquet scan as a pushed filter;
    the NaN test runs right after it.
    """
    require_columns(df, [target], "target")
    y = F.col(target)
    cond = y.isNotNull()
    if isinstance(df.schema[target].dataType, (T.DoubleType, T.FloatType)):
        cond = cond & ~F.isnan(y)
    return df.where(cond)


def select_target(df: DataFrame, target: str, keys=("Id",)) -> DataFrame:
    """The key columns and the target as a double (NaN becomes ``NULL``)."""
    require_columns(df, [*keys, target])
    return df.select(*keys, as_double(target).alias("target"))


def drop_target_column(df: DataFrame, target: str) -> DataFrame:
    """Every column but the target; a target that is not a column is an error."""
    require_columns(df, [target], "target")
    return df.drop(target)


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    """Columns of any numeric type (integral, floating, decimal), table order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def categorical_columns(df: DataFrame, exclude=()) -> list[str]:
    """String columns in table order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.StringType, T.VarcharType, T.CharType)) and f.name not in exclude]


def feature_columns(df: DataFrame, spec: JobSpec) -> tuple[list[str], list[str]]:
    """``(numeric, categorical)`` feature names for ``spec`` on ``df``.

    A ``None`` list is chosen by type among the columns that are neither the
    target nor a key; listed names must exist.
    """
    exclude = {spec.target, *spec.key_columns}
    num = list(spec.num_features) if spec.num_features is not None else numeric_columns(df, exclude)
    cat = list(spec.cat_features) if spec.cat_features is not None else categorical_columns(df, exclude)
    require_columns(df, [*spec.key_columns, spec.target, *num, *cat])
    return num, cat


def select_features(df: DataFrame, spec: JobSpec) -> DataFrame:
    """Keys, then numeric features, then categorical features, values as stored."""
    num, cat = feature_columns(df, spec)
    return df.select(*spec.key_columns, *num, *cat)


def feature_roles(spark: SparkSession, df: DataFrame, spec: JobSpec) -> DataFrame:
    """``(position, column_name, role)`` for every column of ``df`` by type."""
    rows = []
    for i, f in enumerate(df.schema.fields, start=1):
        if f.name == spec.target:
            role = TARGET
        elif f.name in spec.key_columns:
            role = KEY
        elif isinstance(f.dataType, T.NumericType):
            role = NUMERIC
        elif isinstance(f.dataType, (T.StringType, T.VarcharType, T.CharType)):
            role = CATEGORICAL
        else:
            role = EXCLUDED
        rows.append((i, f.name, role))
    schema = "position int, column_name string, role string"
    return spark.createDataFrame(rows, schema)


def schema_frame(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The schema of ``df`` as rows ``(column_name, is_numeric, is_flat)``."""
    rows = [(f.name, isinstance(f.dataType, T.NumericType),
             not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)))
            for f in df.schema.fields]
    return spark.createDataFrame(rows, "column_name string, is_numeric boolean, is_flat boolean")


def spec_validation(spark: SparkSession, table: DataFrame, model_specs: DataFrame) -> DataFrame:
    """One row per spec and named column with ``status`` ok/missing/wrong_type.

    The spec lists are exploded and joined to the table's schema with Spark,
    so any number of specs is checked in one job.
    """
    named = model_specs.select(
        "spec_id",
        F.explode(F.array_union(
            F.array_union(
                F.array(F.struct(F.lit(TARGET).alias("role"), F.col("target").alias("column_name"))),
                F.transform(F.coalesce(F.col("key_columns"), F.array().cast("array<string>")),
                            lambda c: F.struct(F.lit(KEY).alias("role"), c.alias("column_name")))),
            F.array_union(
                F.transform(F.coalesce(F.col("num_features"), F.array().cast("array<string>")),
                            lambda c: F.struct(F.lit(NUMERIC).alias("role"), c.alias("column_name"))),
                F.transform(F.coalesce(F.col("cat_features"), F.array().cast("array<string>")),
                            lambda c: F.struct(F.lit(CATEGORICAL).alias("role"), c.alias("column_name")))),
        )).alias("named"),
    ).select("spec_id", "named.role", "named.column_name").distinct()
    schema = F.broadcast(schema_frame(spark, table))  # one row per table column
    joined = named.join(schema, "column_name", "left")
    status = (
        F.when(F.col("is_numeric").isNull(), F.lit("missing"))
        .when(F.col("role").isin(NUMERIC, TARGET) & ~F.col("is_numeric"), F.lit("wrong_type"))
        .when(~F.col("is_flat"), F.lit("wrong_type"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("spec_id", "role", "column_name", status.alias("status"))


def table_shape(labelled_split: DataFrame, n_num: int, n_cat: int) -> DataFrame:
    """Row and column counts of the feature table, target and both split sides.

    ``labelled_split`` holds the labelled rows with the split's ``is_test``
    flag; one aggregate counts all four parts.
    """
    counts = labelled_split.agg(
        F.count(F.lit(1)).alias("features"),
        F.count_if(~F.col("is_test")).alias("train"),
        F.count_if(F.col("is_test")).alias("test"),
    )
    n_features = n_num + n_cat
    return counts.select(F.explode(F.array(
        F.struct(F.lit("features").alias("part"), F.col("features").alias("n_rows"), F.lit(n_features).cast("bigint").alias("n_columns")),
        F.struct(F.lit("target").alias("part"), F.col("features").alias("n_rows"), F.lit(1).cast("bigint").alias("n_columns")),
        F.struct(F.lit("train").alias("part"), F.col("train").alias("n_rows"), F.lit(n_features).cast("bigint").alias("n_columns")),
        F.struct(F.lit("test").alias("part"), F.col("test").alias("n_rows"), F.lit(n_features).cast("bigint").alias("n_columns")),
    )).alias("p")).select("p.part", "p.n_rows", "p.n_columns")
