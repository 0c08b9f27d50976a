"""Most frequent water levels per sliding event-time window, across all sensors.

Event time is ``ts`` seconds; windows are ``[5k, 5k + 10)``. A row counts in a window
unless a row that arrived before it already carried ``ts >= end + 3``: by then a
watermark three seconds behind the largest event time has closed the window. Counting
runs as a partial and final aggregation per (window, level); ranking is a per-window
group limit, so no window is ever gathered in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.times import within_years
from tidewater.operators.lateness import counts_in_window, high_water
from tidewater.operators.windows import assign_sliding, window_bounds, window_rank
from tidewater.plans.history import repaired_seconds
from tidewater.sources.inbox import good_lines, parse_sensor_lines
from tidewater.sources.tables import readings, sensor_lines

ARRIVAL = ["ingest_ts", "reading_id"]
LINE_ARRIVAL = ["arrived_at", "file_name", "line_no"]


def level_counts(df: DataFrame, order: list[str], size: int = 10, slide: int = 5, delay: int = 3) -> DataFrame:
    """Count counted rows per (sliding window, vc) under a ``delay``-second watermark."""
    return windowed_level_counts(high_water(df, "ts", order, "prev_max_ts"), size, slide, delay)


def windowed_level_counts(marked: DataFrame, size: int = 10, slide: int = 5, delay: int = 3) -> DataFrame:
    """`level_counts` of rows that already carry the mark of the rows before them, ``prev_max_ts``."""
    windowed = assign_sliding(marked, "ts", size, slide)
    counted = windowed.where(counts_in_window("prev_max_ts", F.col("window_start_s") + F.lit(size), delay))
    return counted.groupBy("window_start_s", "vc").agg(F.count(F.lit(1)).alias("cnt"))


def ranked_levels(counts: DataFrame, size: int = 10, n: int = 2) -> DataFrame:
    """Ranks 1..n of levels per window, by count descending then level ascending."""
    ranked = window_rank(counts, ["window_start_s"], [F.col("cnt").desc(), F.col("vc").asc()], n)
    return ranked.select(*window_bounds("window_start_s", size), F.col("rnk").cast("int"), "vc", "cnt")


def windowed_top_levels(spark: SparkSession, tables: str, n: int = 2) -> DataFrame:
    """Top ``n`` levels per 10 s window sliding by 5 s, tolerating 3 s of disorder."""
    r = readings(spark, tables).where(F.col("ts").isNotNull() & F.col("vc").isNotNull())
    r = r.select("reading_id", "ts", "vc", "ingest_ts")
    return ranked_levels(level_counts(r, ARRIVAL), n=n)


def top_levels_window_all(spark: SparkSession, tables: str, n: int = 2) -> DataFrame:
    """Per window, the list of the ``n`` most frequent levels and their counts."""
    r = readings(spark, tables).where(F.col("ts").isNotNull() & F.col("vc").isNotNull())
    r = r.select("reading_id", "ts", "vc", "ingest_ts")
    ranked = window_rank(level_counts(r, ARRIVAL), ["window_start_s"], [F.col("cnt").desc(), F.col("vc").asc()], n)
    lists = ranked.groupBy("window_start_s").agg(F.sort_array(F.collect_list(F.struct("rnk", "vc", "cnt"))).alias("_t"))
    return lists.select(
        *window_bounds("window_start_s", 10), F.col("_t.vc").alias("top_vc"), F.col("_t.cnt").alias("top_cnt")
    )


def timed_lines(lines: DataFrame) -> DataFrame:
    """Levels of the good lines with their event time in seconds, but for times no calendar holds."""
    rows = good_lines(parse_sensor_lines(lines)).select(*LINE_ARRIVAL, repaired_seconds(F.col("ts")).alias("ts"), "vc")
    return rows.where(within_years(F.col("ts"), 2, 9998))


def line_stream_top_levels(spark: SparkSession, tables: str, n: int = 2) -> DataFrame:
    """Top levels from raw inbox lines: parse, drop bad lines, then rank as above."""
    return ranked_levels(level_counts(timed_lines(sensor_lines(spark, tables)), LINE_ARRIVAL), n=n)
