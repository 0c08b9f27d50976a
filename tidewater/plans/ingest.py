"""Ingest jobs: raw inbox lines and message-log records into typed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.inbox import good_lines, parse_sensor_lines, quarantined_lines
from tidewater.sources.logs import RECORD_ID, decoded_values, distinct_records, parsed_records
from tidewater.sources.tables import log_records, sensor_lines


def sensor_line_outputs(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    """Good inbox lines as typed readings, and bad lines for quarantine."""
    parsed = parse_sensor_lines(sensor_lines(spark, tables))
    good = good_lines(parsed).select("file_name", "line_no", "sensor_id", "ts", "vc")
    return {"readings": good, "quarantine": quarantined_lines(parsed)}


def sensor_line_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Typed readings parsed from the good inbox lines."""
    return sensor_line_outputs(spark, tables)["readings"]


#: The topic that gateways publish level lines to.
LEVEL_TOPIC = "water.levels.raw"


def text_records(records: DataFrame, topic: str = LEVEL_TOPIC, delay: str = "10 seconds") -> DataFrame:
    """Records of ``topic`` with a valid UTF-8 value, as text lines with their event time.

    On a stream, the watermark trails the largest event time by ``delay``.
    """
    lines = decoded_values(records.where(F.col("topic") == topic)).where(F.col("line").isNotNull())
    return lines.select(*RECORD_ID, "line", F.col("timestamp").alias("event_time")).withWatermark("event_time", delay)


def log_record_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct records with a valid UTF-8 value, as text lines with their event time."""
    return text_records(distinct_records(log_records(spark, tables)))


def record_outputs(records: DataFrame, topic: str | None = None) -> dict[str, DataFrame]:
    """Typed readings from the good records of ``topic``, or of all topics, and the bad ones with their coordinates."""
    parsed = parsed_records(records if topic is None else records.where(F.col("topic") == topic))
    good = parsed.where("good").select(
        *RECORD_ID, "sensor_id", "ts", "vc", F.col("timestamp").alias("record_ts")
    )
    bad = parsed.where(~F.col("good")).select(*RECORD_ID, "value")
    return {"readings": good, "quarantine": bad}


def log_readings_outputs(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    """`record_outputs` of the stored message log, each record counted once."""
    return record_outputs(distinct_records(log_records(spark, tables)))


def log_readings_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """The message log as a typed, de-duplicated readings table."""
    return log_readings_outputs(spark, tables)["readings"]


def inbox_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Inbox lines that do not parse, with their file name, line number and text."""
    return sensor_line_outputs(spark, tables)["quarantine"]


def log_record_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct message-log records whose value is missing, not UTF-8 or not a reading."""
    return log_readings_outputs(spark, tables)["quarantine"]
