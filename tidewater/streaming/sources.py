"""Streaming sources: landed text files as lines, and stored tables replayed as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.inbox import lines_of_files


def landed_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they land under ``folder``: file_name, line_no, arrived_at, line.

    Each file is read whole, so line numbers are exact; ``arrived_at`` is the file's
    modification time. New files are picked up by each micro-batch.
    """
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(folder).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("_text"),
    )
    return lines_of_files(files)


def table_stream(
    spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Parquet files under ``folder`` as a stream, a file per micro-batch by default."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
