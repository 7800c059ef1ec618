"""Comma-separated sale files, landed as a table of lines.

The input has one row per physical line: ``file_name``, ``line_no`` (1-based
within the file) and ``line`` (the text without its newline).  Each file's
lines in ``line_no`` order form one CSV file whose first line is its header;
all files together form one data set.

Each line is classified once:

* ``header``           -- line 1 of its file;
* ``blank``            -- empty once a trailing carriage return is removed;
* ``repeated_header``  -- equal to its file's header (carriage return ignored);
* ``too_many_fields``  -- more fields than the header;
* ``record``           -- everything else, short rows included (missing
  trailing fields are ``NULL``).

The last two of the bad kinds are quarantined with their origin.  Parsing is
per line and runs in the JVM.  When every file has the same header (the usual
case) the whole read is a narrow map with no shuffle; otherwise lines are
joined to their file's header, broadcasting the header table only when its row
count is proven small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelcast.functions import csv_fields as cf

# Header tables with at most this many files are broadcast to the line scan.
MAX_BROADCAST_FILES = 200_000


@dataclass(frozen=True)
class LineLayout:
    """What the header lines say: output column names and how to find them."""

    columns: tuple[str, ...]
    single_header: str | None  # the one header text when every file agrees
    single_names: tuple[str, ...] | None = None


def _fields(text: F.Column) -> F.Column:
    return F.transform(cf.split_fields(text), cf.unquote)


def header_layout(lines: DataFrame) -> LineLayout:
    """Column names of all header lines, in the order of the first file and place that has each.

    The driver receives one row for each column name, however many headers there are.
    """
    headers = (
        lines.where(F.col("line_no") == 1)
        .groupBy(cf.strip_carriage_return(F.col("line")).alias("header")).agg(F.min("file_name").alias("first_file"))
        .select("header", "first_file", _fields(F.col("header")).alias("names"))
    )
    some = headers.limit(2).collect()
    if not some:
        raise ValueError("no header lines: no file has a line 1")
    if len(some) == 1:
        names = some[0]["names"]
        return LineLayout(tuple(dict.fromkeys(names)), some[0]["header"], tuple(names))
    first_seen = (
        headers.select("first_file", F.posexplode("names").alias("place", "name"))
        .groupBy("name").agg(F.min(F.struct("first_file", "place")).alias("seen")).orderBy("seen").collect()
    )
    return LineLayout(tuple(row["name"] for row in first_seen), None)


def classify_lines(lines: DataFrame, layout: LineLayout | None = None) -> tuple[DataFrame, LineLayout]:
    """Lines after the first of each file, with ``kind`` and parsed ``fields``."""
    layout = layout or header_layout(lines)
    text = cf.strip_carriage_return(F.col("line"))
    body = lines.where(F.col("line_no") != 1)
    if layout.single_header is not None:
        header_text = F.lit(layout.single_header)
        header_names = F.array(*[F.lit(n) for n in layout.single_names])
        joined = body.select("file_name", "line_no", "line",
                             header_text.alias("header"), header_names.alias("header_names"))
    else:
        headers = lines.where(F.col("line_no") == 1).select(
            "file_name",
            cf.strip_carriage_return(F.col("line")).alias("header"),
        ).select("file_name", "header", _fields(F.col("header")).alias("header_names"))
        if headers.limit(MAX_BROADCAST_FILES + 1).count() <= MAX_BROADCAST_FILES:
            headers = F.broadcast(headers)
        joined = body.join(headers, "file_name")
    n_fields = cf.count_fields(text)
    kind = (
        F.when(text == F.lit(""), F.lit("blank"))
        .when(text == F.col("header"), F.lit("repeated_header"))
        .when(n_fields > F.size("header_names"), F.lit("too_many_fields"))
        .otherwise(F.lit("record"))
    )
    out = joined.select(
        "file_name", "line_no", "line", "header_names",
        kind.alias("kind"),
        F.when(kind == F.lit("record"), _fields(text)).alias("fields"),
    )
    return out, layout


def _named_fields(classified: DataFrame, layout: LineLayout) -> list[F.Column]:
    out = []
    for name in layout.columns:
        if layout.single_names is not None:
            # One header for all files: every name has a fixed position.
            pos = F.lit(layout.single_names.index(name) + 1)
        else:
            pos = F.array_position(F.col("header_names"), F.lit(name)).cast("int")
        out.append(F.when(pos > 0, F.try_element_at(F.col("fields"), pos)).alias(name))
    return out


def spread(lines: DataFrame) -> DataFrame:
    """Lines spread over the session's cores when they arrive in fewer partitions.

    A feed stored as one small file is read by one task; per-line parsing is
    the costly part, so it pays to spread such input before parsing.  Input
    that already has enough partitions is left as it is (no shuffle).
    """
    target = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() >= target:
        return lines
    return lines.repartition(target)


def scan_records(lines: DataFrame) -> DataFrame:
    """Record lines split into header-named string fields, raw text kept."""
    return _records(*classify_lines(lines))


def _records(classified: DataFrame, layout: LineLayout) -> DataFrame:
    records = classified.where(F.col("kind") == "record")
    return records.select("file_name", "line_no", *_named_fields(records, layout))


def apply_null_tokens(scanned: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Fields whose whole text is a null token become ``NULL``; all stay strings."""
    cols = [F.col(c) for c in keep]
    cols += [cf.null_token_to_null(F.col(c)).alias(c) for c in scanned.columns if c not in keep]
    return scanned.select(*cols)


def infer_types(values: DataFrame, columns: list[str] | None = None) -> list[tuple[str, str]]:
    """``(column, type)`` for string columns, judged on all of their values.

    One aggregate pass computes, per column, whether every non-null value is
    a 64-bit integer, a decimal number, or a boolean spelling; only that one
    row of flags reaches the driver.
    """
    columns = list(columns or values.columns)
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.bool_and(v.isNull() | cf.is_bigint_text(v)).alias(f"i{i}"),
            F.bool_and(v.isNull() | cf.is_double_text(v)).alias(f"d{i}"),
            F.bool_and(v.isNull() | cf.is_boolean_text(v)).alias(f"b{i}"),
        ]
    flags = values.agg(*aggs).collect()[0]
    out = []
    for i, c in enumerate(columns):
        if flags[f"n{i}"] == 0:
            t = "double"
        elif flags[f"i{i}"]:
            t = "bigint"
        elif flags[f"d{i}"]:
            t = "double"
        elif flags[f"b{i}"]:
            t = "boolean"
        else:
            t = "string"
        out.append((c, t))
    return out


def schema_table(spark, types: list[tuple[str, str]]) -> DataFrame:
    """Inferred types as rows ``(position, column_name, data_type)``."""
    schema = T.StructType([
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
    ])
    return spark.createDataFrame([(i + 1, c, t) for i, (c, t) in enumerate(types)], schema)


def cast_columns(values: DataFrame, types: list[tuple[str, str]], keep=("file_name", "line_no")) -> DataFrame:
    """String fields converted to their types; text that does not fit is ``NULL``."""
    cols = [F.col(c) for c in keep if c in values.columns]
    cols += [cf.typed_value(F.col(c), t).alias(c) for c, t in types]
    return values.select(*cols)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Quarantined lines: ``file_name, line_no, line, reason``."""
    return _malformed(classify_lines(lines)[0])


def _malformed(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind").isin("too_many_fields", "repeated_header")).select(
        "file_name", "line_no", "line", F.col("kind").alias("reason"))


def typed_records(lines: DataFrame, types: list[tuple[str, str]] | None = None) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Record lines with null tokens applied and every column typed.

    ``types`` declares the schema; when omitted it is inferred from all values.
    """
    tokens = apply_null_tokens(scan_records(lines))
    if types is None:
        types = infer_types(tokens, [c for c in tokens.columns if c not in ("file_name", "line_no")])
    return cast_columns(tokens, types), types


def ingest_lines(lines: DataFrame, output_path: str | None = None, quarantine_path: str | None = None,
                 types: list[tuple[str, str]] | None = None) -> DataFrame:
    """The typed table of the landed files, optionally written as Parquet.

    When paths are given the typed rows and the quarantined lines are written
    there and the typed table is returned as read back, so later steps start
    from stored data instead of re-parsing the lines.
    """
    lines = spread(lines)
    if output_path is None:
        typed, _ = typed_records(lines, types)
        return typed
    # Lines are split once, for the quarantine, the type inference and the typed table.
    classified, layout = classify_lines(lines)
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if quarantine_path is not None:
            _malformed(classified).write.parquet(quarantine_path)
        tokens = apply_null_tokens(_records(classified, layout))
        if types is None:
            types = infer_types(tokens, [c for c in tokens.columns if c not in ("file_name", "line_no")])
        cast_columns(tokens, types).write.parquet(output_path)
    finally:
        classified.unpersist()
    return lines.sparkSession.read.parquet(output_path)
