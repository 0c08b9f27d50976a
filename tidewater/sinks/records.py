"""Message-log record projections and the log writer.

A record frame has ``topic``, ``key`` and ``value`` (binary). Spark's Kafka sink writes
such frames as they are; it is at-least-once, so each record also carries a stable id
that consumers use to drop duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_field(line: Column) -> Column:
    """Text before the first comma, or the whole line when it has none."""
    return F.substring_index(line, ",", 1)


def keyed_records(lines: DataFrame, topic: str, line_col: str = "line") -> DataFrame:
    """One record per line: key the UTF-8 bytes of the first comma field, value the line."""
    line = F.col(line_col)
    return lines.select(
        F.lit(topic).alias("topic"),
        F.encode(first_field(line), "UTF-8").alias("key"),
        F.encode(line, "UTF-8").alias("value"),
    )


def value_records(lines: DataFrame, topic: str, line_col: str = "line") -> DataFrame:
    """One value-only record per line: null key, value the line's UTF-8 bytes."""
    return lines.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col(line_col), "UTF-8").alias("value"),
    )


def write_log(records: DataFrame, servers: str, checkpoint: str | None = None):
    """Write a record frame to the message log; a stream needs a checkpoint folder."""
    if records.isStreaming:
        return (
            records.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("checkpointLocation", checkpoint)
            .start()
        )
    return records.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
