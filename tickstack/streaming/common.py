"""Stream reader and trigger helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType


def read_folder(spark: SparkSession, source: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def with_trigger(writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
    """Process what is available and stop, or poll continuously."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime="30 seconds")
