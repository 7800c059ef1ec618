"""Comma-separated files on storage: writing, reading back, and cutting into lines.

Writing uses Spark's CSV writer with a header in every part file, no row index, ``NULL`` as the empty field, quotes
only where a field holds a comma, quote or line break, and no trimming of blanks.

Reading streams each file through Spark's parser, so that a quoted value may span lines, and then applies the same
null tokens and type rules as for landed lines (:mod:`parcelcast.sources.landed_csv`). A file with such values
can't be cut between tasks, so that writers bound the size of part files with ``max_records_per_file``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.sources import landed_csv

MAX_RECORDS_PER_FILE = 200_000


def write_csv(df: DataFrame, path: str, max_records_per_file: int = MAX_RECORDS_PER_FILE) -> None:
    """Write ``df`` as CSV part files with a header line each, in a new folder ``path``."""
    (df.write
     .option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("nullValue", "")
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("maxRecordsPerFile", max_records_per_file)
     .csv(path))


def read_csv(spark: SparkSession, path: str, types: list[tuple[str, str]] | None = None) -> DataFrame:
    """Typed records of the CSV files under ``path``; without ``types`` all values decide on them."""
    texts = spark.read.csv(path, header=True, quote='"', escape='"', multiLine=True, maxCharsPerColumn=-1,
                           ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    values = landed_csv.apply_null_tokens(texts, keep=())
    return landed_csv.cast_columns(values, types or landed_csv.infer_types(values), keep=())


def lines_of_files(files: DataFrame, root: str) -> DataFrame:
    """Explode whole-file rows ``(uri, value)`` into numbered lines."""
    body = F.regexp_replace(F.col("value"), r"\n$", "")
    rel = F.regexp_replace(F.col("uri"), r"^.*?" + _escape(root.split(":", 1)[-1]) + "/", "")
    return files.select(rel.alias("file_name"), F.posexplode(F.split(body, "\n")).alias("pos", "line")) \
        .select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch)
    return "".join(out)
