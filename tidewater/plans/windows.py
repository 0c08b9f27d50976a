"""Per-sensor window jobs: event-time, arrival-time, session and count windows.

No row is treated as late here: each job covers the whole input. Sums widen to
``bigint``. Rows with a null sensor_id or a null level are left out unless stated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.scan import Agg, running
from tidewater.operators.windows import (
    assign_tumbling,
    count_windows_sliding,
    count_windows_tumbling,
    cover_sessions,
    dealt_window_sums,
    time_window,
    time_window_sums,
    window_bounds,
)
from tidewater.sources.tables import readings

ARRIVAL = ["ingest_ts", "reading_id"]


def _rows(spark: SparkSession, tables: str, *required: str) -> DataFrame:
    r = readings(spark, tables)
    for c in required:
        r = r.where(F.col(c).isNotNull())
    return r


def tumbling_window_sums(spark: SparkSession, tables: str, size: int = 10) -> DataFrame:
    """Per sensor, level sum and count in 10 s tumbling event-time windows."""
    r = _rows(spark, tables, "sensor_id", "vc", "ts")
    return dealt_window_sums(r, ["sensor_id"], F.col("ts"), size).select(
        "sensor_id", "window_start", "window_end", "vc_sum", "cnt"
    )


def sliding_window_sums(spark: SparkSession, tables: str, size: int = 10, slide: int = 5) -> DataFrame:
    """Per sensor, level sum and count in 10 s event-time windows sliding by 5 s."""
    r = _rows(spark, tables, "sensor_id", "vc", "ts")
    return dealt_window_sums(r, ["sensor_id"], F.col("ts"), size, slide).select(
        "sensor_id", "window_start", "window_end", "vc_sum", "cnt"
    )


def ingest_tumbling_window(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor, incremental level sum and true row count in 10 s arrival-time windows."""
    r = _rows(spark, tables, "sensor_id", "vc")
    return dealt_window_sums(r, ["sensor_id"], F.unix_seconds("ingest_ts"), 10).select(
        "sensor_id", "window_start", "window_end", "vc_sum", "cnt"
    )


def offset_daily_window(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor, arrival-time days starting at midnight UTC+8 (16:00 UTC)."""
    r = _rows(spark, tables, "sensor_id", "vc")
    return time_window_sums(r, ["sensor_id"], "ingest_ts", "1 day", "1 day", "-8 hours").select(
        "sensor_id", "window_start", "window_end", "cnt", "vc_sum"
    )


def ingest_sliding_window(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor, 10 s arrival-time windows sliding by 2 s."""
    r = _rows(spark, tables, "sensor_id", "vc")
    return dealt_window_sums(r, ["sensor_id"], F.unix_seconds("ingest_ts"), 10, 2).select(
        "sensor_id", "window_start", "window_end", "cnt", "vc_sum"
    )


def session_window(spark: SparkSession, tables: str, gap_s: int = 5) -> DataFrame:
    """Per sensor, arrival sessions that end after more than 5 quiet seconds.

    Each row covers ``[ingest_ts, ingest_ts + gap)``; covers that overlap or touch merge,
    so a gap of exactly 5 s stays in the session.
    """
    r = _rows(spark, tables, "sensor_id", "vc").select("reading_id", "sensor_id", "vc", "ingest_ts")
    r = r.withColumn("_end", F.col("ingest_ts") + F.expr(f"INTERVAL {gap_s} SECONDS"))
    s = cover_sessions(r, ["sensor_id"], "ingest_ts", "_end", ["reading_id"])
    return s.select("sensor_id", "session_start", "session_end", "cnt", "vc_sum")


def dynamic_gap_session(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor, arrival sessions where each row's own gap is its ``ts`` in seconds."""
    r = _rows(spark, tables, "sensor_id", "vc").where(F.col("ts") > 0)
    r = r.select("reading_id", "sensor_id", "vc", "ingest_ts", "ts")
    r = r.withColumn("_end", F.timestamp_micros(F.unix_micros("ingest_ts") + F.col("ts") * 1_000_000))
    s = cover_sessions(r, ["sensor_id"], "ingest_ts", "_end", ["reading_id"])
    return s.select("sensor_id", "session_start", "session_end", "cnt", "vc_sum")


def count_window_tumbling(spark: SparkSession, tables: str, size: int = 5) -> DataFrame:
    """Per sensor, consecutive groups of five readings in arrival order; full groups only."""
    r = _rows(spark, tables, "sensor_id", "vc").select("reading_id", "sensor_id", "vc", "ingest_ts")
    return count_windows_tumbling(r, ["sensor_id"], ARRIVAL, size)


def count_window_sliding(spark: SparkSession, tables: str, size: int = 5, slide: int = 2) -> DataFrame:
    """Per sensor, at every second reading, the last five readings or fewer."""
    r = _rows(spark, tables, "sensor_id", "vc").select("reading_id", "sensor_id", "vc", "ingest_ts")
    return count_windows_sliding(r, ["sensor_id"], ARRIVAL, size, slide)


def window_all_totals(spark: SparkSession, tables: str, size: int = 10) -> DataFrame:
    """Across all sensors: rows, level sum and distinct sensors per 10 s event-time window."""
    r = assign_tumbling(_rows(spark, tables, "ts", "vc"), "ts", size)
    agg = r.groupBy("window_start_s").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum(F.col("vc").cast("bigint")).alias("vc_sum"),
        F.count_distinct("sensor_id").alias("sensors"),
    )
    return agg.select(*window_bounds("window_start_s", size), "cnt", "vc_sum", "sensors")


def window_reduce(spark: SparkSession, tables: str, size: int = 10) -> DataFrame:
    """Per sensor and 10 s event-time window: the last-arrived row's ts and the level sum."""
    r = assign_tumbling(_rows(spark, tables, "sensor_id", "ts", "vc"), "ts", size)
    agg = r.groupBy("sensor_id", "window_start_s").agg(
        F.max_by("ts", F.struct(*ARRIVAL)).alias("ts"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")
    )
    return agg.select("sensor_id", *window_bounds("window_start_s", size), "ts", "vc_sum")


def window_process_contents(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor and 10 s arrival-time window: bounds, row count and every row, in arrival order."""
    r = time_window(_rows(spark, tables, "sensor_id"), "ingest_ts", "10 seconds")
    agg = r.groupBy("sensor_id", "_window").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sort_array(F.collect_list(F.struct(*ARRIVAL, "vc"))).alias("_rows"),
    )
    return agg.select(
        "sensor_id",
        F.col("_window.start").alias("window_start"),
        F.col("_window.end").alias("window_end"),
        "cnt",
        F.col("_rows.reading_id").alias("reading_ids"),
        F.col("_rows.vc").alias("vcs"),
    )


def every_nth(n: int) -> Callable[[Column], Column]:
    """A count trigger: fire when a key's running row count reaches a multiple of ``n``."""
    return lambda cnt: (cnt % n) == 0


def global_window_trigger(
    spark: SparkSession, tables: str, trigger: Callable[[Column], Column] = every_nth(100)
) -> DataFrame:
    """One endless window per sensor, emitted only on rows where ``trigger(cnt)`` holds.

    The window's contents so far are reduced to count, level sum and maximum with the
    ordered scan; the caller's trigger decides which of those running results are emitted.
    """
    r = _rows(spark, tables, "sensor_id", "vc").select("reading_id", "sensor_id", "vc", "ingest_ts")
    r = r.withColumn("_v", F.col("vc").cast("bigint"))
    scanned = running(
        r,
        ARRIVAL,
        [Agg("count", "_v", "cnt"), Agg("sum", "_v", "vc_sum"), Agg("max", "vc", "vc_max")],
        keys=["sensor_id"],
    )
    return scanned.where(trigger(F.col("cnt"))).select("sensor_id", "reading_id", "cnt", "vc_sum", "vc_max")
