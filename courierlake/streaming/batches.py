"""What all streams share: a source of arriving files, and tables that each micro-batch adds its own part to."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from courierlake.sources import storage
from courierlake.sources.tables import schema_of


def read_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of ``table`` arriving as Parquet files in ``source`` (fixed schema)."""
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(source):
        folder, name = os.path.split(source)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def start(stream: DataFrame, process, checkpoint: str, available_now: bool, processing_time: str):
    """Start calling ``process(batch, batch_id)``; returns the ``StreamingQuery``."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the folder ``<path>/batch_id=<batch_id>`` with ``df`` (a retried micro-batch rewrites it)."""
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of all micro-batches (none if there was none yet)."""
    return spark.read.schema(schema).parquet(path) if storage.exists(spark, path) else spark.createDataFrame([], schema)
