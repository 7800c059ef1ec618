"""Streaming ingest of comma-separated sale files as they land in a folder.

A file stream reads each new file whole (``wholetext``), so a file's header
and line numbers travel with it.  Every micro-batch is parsed with the same
rules as the batch reader (:mod:`parcelcast.sources.landed_csv`) against a
declared schema, and written to a folder named after the batch id, both for
the records and for the quarantined lines.  Spark's checkpoint records which
files each batch holds; a batch that is replayed after a stop rewrites its own
folder with the same content, so the target never loses or repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelcast.sources import csv_files, landed_csv

BATCH_COLUMN = "batch_id"
FILES_PER_BATCH = 64

# The declared layout of a landed sale file: key, ten numeric features (some
# files write whole numbers with ".0", so they are doubles), eighteen
# categorical features, sale month and year, and the price.
NUMERIC_FIELDS = ("LotArea", "OverallQual", "OverallCond", "YearBuilt", "YearRemodAdd", "MasVnrArea",
                  "TotalBsmtSF", "GrLivArea", "GarageCars", "GarageArea")
CATEGORICAL_FIELDS = ("MSZoning", "Street", "Alley", "LotShape", "LandContour", "Neighborhood", "Condition1",
                      "BldgType", "HouseStyle", "RoofStyle", "Exterior1st", "Exterior2nd", "MasVnrType",
                      "Foundation", "Heating", "CentralAir", "SaleType", "SaleCondition")
SALE_FILE_TYPES = ([("Id", "bigint")] + [(c, "double") for c in NUMERIC_FIELDS]
                   + [(c, "string") for c in CATEGORICAL_FIELDS]
                   + [("MoSold", "bigint"), ("YrSold", "bigint"), ("SalePrice", "bigint")])


def _batch_writer(landing_root: str, target: str, quarantine: str, types):
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = csv_files.lines_of_files(batch, landing_root).persist()
        try:
            if lines.isEmpty():
                return
            records, _ = landed_csv.typed_records(lines, types)
            records.write.mode("overwrite").parquet(f"{target}/{BATCH_COLUMN}={batch_id}")
            landed_csv.malformed_lines(lines).write.mode("overwrite").parquet(
                f"{quarantine}/{BATCH_COLUMN}={batch_id}")
        finally:
            lines.unpersist()
    return write


def start_ingest(spark: SparkSession, landing: str, target: str, quarantine: str, checkpoint: str,
                 types: list[tuple[str, str]], pattern: str = "*.csv",
                 files_per_batch: int = FILES_PER_BATCH, available_now: bool = True) -> StreamingQuery:
    """Start the ingest of files under ``landing`` into ``target``.

    ``types`` is the declared ``[(column, type)]`` schema; values that do not
    fit their type become null.  With ``available_now`` the query processes
    every file present and stops; otherwise it keeps watching the folder.
    """
    files = (spark.readStream.format("text").option("wholetext", True)
             .option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
             .option("maxFilesPerTrigger", files_per_batch).load(landing)
             .select(F.input_file_name().alias("uri"), "value"))
    writer = (files.writeStream.foreachBatch(_batch_writer(landing.rstrip("/"), target, quarantine, types))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The target table as one DataFrame, without the batch folder column."""
    return spark.read.parquet(target).drop(BATCH_COLUMN)
