"""Readers for the stored tables of the monitoring platform.

Each table is one Parquet dataset under a base folder. Readers return lazy frames, so
column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "readings",
    "flow_readings",
    "sensor_lines",
    "log_records",
    "threshold_updates",
    "sensor_tags",
    "text_lines",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def readings(spark: SparkSession, base: str) -> DataFrame:
    """Level readings: reading_id, sensor_id, ts, vc, ingest_ts, feed."""
    return read_table(spark, base, "readings")


def flow_readings(spark: SparkSession, base: str) -> DataFrame:
    """Flow readings: flow_id, sensor_id, ts, flow, ingest_ts, feed."""
    return read_table(spark, base, "flow_readings")


def sensor_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw inbox lines: file_name, line_no, arrived_at, line."""
    return read_table(spark, base, "sensor_lines")


def log_records(spark: SparkSession, base: str) -> DataFrame:
    """Message-log records as a consumer reads them."""
    return read_table(spark, base, "log_records")


def threshold_updates(spark: SparkSession, base: str) -> DataFrame:
    """Operator threshold messages: update_id, sent_at, value."""
    return read_table(spark, base, "threshold_updates")


def sensor_tags(spark: SparkSession, base: str) -> DataFrame:
    """Site tags: tag_id, sensor_id, tag, tagged_at."""
    return read_table(spark, base, "sensor_tags")


def text_lines(spark: SparkSession, base: str) -> DataFrame:
    """Free-text note lines: file_name, line_no, arrived_at, line."""
    return read_table(spark, base, "text_lines")
