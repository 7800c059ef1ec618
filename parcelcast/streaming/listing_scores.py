"""Streaming scoring of open listings with a model fitted beforehand.

Listings arrive as Parquet files in a folder.  The fitted pipeline (the
preprocessing stages and the forest) is applied to the stream as it is: every
stage is a per-row projection, so arrival order and batch boundaries never
change a prediction.  The Parquet file sink commits each batch in its own
log under the checkpoint, which gives exactly-once output across stops and
restarts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

FILES_PER_BATCH = 1


def start_scoring(spark: SparkSession, model: PipelineModel, source: str, schema: StructType,
                  sink: str, checkpoint: str, key: str = "listing_id",
                  files_per_batch: int = FILES_PER_BATCH, available_now: bool = True) -> StreamingQuery:
    """Start scoring the Parquet files under ``source``, appending to ``sink``."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    scored = model.transform(stream).select(key, "prediction")
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_scores(spark: SparkSession, sink: str) -> DataFrame:
    """Every committed prediction of the sink (the sink's log decides what counts)."""
    return spark.read.parquet(sink)
