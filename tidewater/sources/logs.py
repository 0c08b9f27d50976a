"""Message-log records (topic, partition, offset, key, value, timestamp) as Spark frames.

The same column layout is what Spark's Kafka source produces, so these functions apply
unchanged to ``spark.readStream.format("kafka")`` output and to stored record tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.inbox import reading_fields

RECORD_ID = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record id; a replayed record is an identical copy and counts once."""
    return records.dropDuplicates(RECORD_ID)


def decoded_values(records: DataFrame) -> DataFrame:
    """Add ``line``: the value as UTF-8 text, or null when it is null or not valid UTF-8."""
    text = F.col("value").cast("string")
    return records.withColumn("line", F.when(F.is_valid_utf8(text), text))


def parsed_records(records: DataFrame) -> DataFrame:
    """Decoded records with ``sensor_id``, ``ts``, ``vc`` and ``good`` from the value line."""
    dec = decoded_values(records)
    sensor_id, ts, vc, good = reading_fields(F.col("line"))
    return dec.withColumns(
        {
            "sensor_id": sensor_id,
            "ts": ts,
            "vc": vc,
            "good": F.coalesce(F.col("line").isNotNull() & good, F.lit(False)),
        }
    )


def kafka_stream(
    spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest", committed_only: bool = True
) -> DataFrame:
    """Subscribe to ``topic`` from ``starting_offsets``; ``committed_only`` reads committed records."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if committed_only:
        reader = reader.option("kafka.isolation.level", "read_committed")
    return reader.load()
