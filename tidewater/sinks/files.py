"""File sinks: readings as text lines in hourly folders, and labelled outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ZONE = "Asia/Shanghai"


def hour_bucket(ts: Column, zone: str = ZONE) -> Column:
    """Folder name ``yyyy-MM-dd--HH`` of an instant in the given time zone.

    The zone's wall-clock time is taken as microseconds (``from_utc_timestamp`` shifts
    the instant by the zone's offset at that instant) and cut into day and hour with
    integer arithmetic, so the name never depends on the session time zone, also across
    daylight-saving changes.
    """
    local_us = F.unix_micros(F.from_utc_timestamp(ts, zone))
    day = F.date_from_unix_date(F.floor(local_us / F.lit(86_400_000_000)).cast("int"))
    hour = F.floor(F.pmod(local_us, F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")
    return F.concat(day.cast("string"), F.lit("--"), F.lpad(hour.cast("string"), 2, "0"))


def reading_line(*cols: str) -> Column:
    """Fields joined by commas; a null field is written as empty text."""
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def bucketed_lines(df: DataFrame, time_col: str = "ingest_ts", fields=("sensor_id", "ts", "vc")) -> DataFrame:
    """(bucket, line) per row: the arrival-hour folder and the row as text."""
    return df.select(hour_bucket(F.col(time_col)).alias("bucket"), reading_line(*fields).alias("line"))


def write_bucketed_lines(
    lines: DataFrame,
    path: str,
    max_records_per_file: int = 50_000,
    checkpoint: str | None = None,
    roll_seconds: int = 10,
):
    """Write ``(bucket, line)`` rows as UTF-8 text under ``path/bucket=.../``.

    Files roll at ``max_records_per_file`` lines (about 1 MiB for reading lines) and, for
    streams, at every ``roll_seconds`` trigger. Spark's file sink commits a file only
    when its task succeeds, and the stream's commit log makes restarts exactly-once.
    """
    if lines.isStreaming:
        return (
            lines.writeStream.format("text")
            .partitionBy("bucket")
            .option("path", path)
            .option("checkpointLocation", checkpoint)
            .option("maxRecordsPerFile", max_records_per_file)
            .trigger(processingTime=f"{roll_seconds} seconds")
            .start()
        )
    lines.write.mode("append").option("maxRecordsPerFile", max_records_per_file).partitionBy("bucket").text(path)
    return None


def write_labelled(df: DataFrame, path: str, label: str = "label", fmt: str = "parquet", checkpoint: str | None = None):
    """Write a labelled table split into one folder per label.

    A stream is written by one file-sink query, so every label of a micro-batch commits
    together and restarts are exactly-once.
    """
    if df.isStreaming:
        return (
            df.writeStream.format(fmt)
            .partitionBy(label)
            .option("path", path)
            .option("checkpointLocation", checkpoint)
            .start()
        )
    df.write.mode("overwrite").partitionBy(label).format(fmt).save(path)
    return None
