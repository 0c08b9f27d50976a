"""Timer and operator-state jobs: event-time and arrival-time deadlines, per-feed counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.lateness import watermark_ms
from tidewater.operators.scan import Agg, running
from tidewater.operators.windows import HOUR, deal_hours
from tidewater.sources.tables import readings

ARRIVAL = ["ingest_ts", "reading_id"]


def event_time_deadlines(spark: SparkSession, tables: str, after_s: int = 5, delay: int = 3) -> DataFrame:
    """Per-sensor timers at ``ts + 5 s``, one per (sensor, deadline), fired by the final watermark.

    The final watermark is the largest ts in ms minus the delay minus 1 ms; it is computed
    as a scalar subquery, and a timer fires when its deadline in ms is at or below it.
    """
    r = readings(spark, tables).where(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull())
    final_wm = watermark_ms(r.select(F.max("ts")).scalar(), delay)
    due = r.select("sensor_id", (F.col("ts") + after_s).alias("_deadline_s"))
    timers = deal_hours(due, ["sensor_id"], F.col("_deadline_s")).groupBy("sensor_id", HOUR, "_deadline_s").agg(
        F.count(F.lit(1)).alias("registrations")
    )
    fired = timers.where(F.col("_deadline_s") * 1000 <= final_wm)
    return fired.select("sensor_id", F.timestamp_seconds("_deadline_s").alias("deadline"), "registrations")


def ingest_time_deadlines(spark: SparkSession, tables: str, after_s: int = 5) -> DataFrame:
    """Per-sensor arrival-clock timers at ``ingest_ts + 5 s``, one per distinct arrival time."""
    r = readings(spark, tables).where(F.col("sensor_id").isNotNull())
    fire_at = F.col("ingest_ts") + F.expr(f"INTERVAL {after_s} SECONDS")
    due = deal_hours(r.select("sensor_id", fire_at.alias("fire_at")), ["sensor_id"], F.unix_seconds("fire_at"))
    return due.groupBy("sensor_id", HOUR, "fire_at").agg(F.count(F.lit(1)).alias("registrations")).drop(HOUR)


def shard_record_counter(spark: SparkSession, tables: str) -> DataFrame:
    """Running count of rows per gateway feed in arrival order.

    Feeds are few and large, so the count runs on the ordered scan: each feed is split
    into range buckets whose counts carry forward.
    """
    r = readings(spark, tables).select("reading_id", "feed", "ingest_ts").withColumn("_one", F.lit(1))
    counted = running(r, ARRIVAL, [Agg("count", "_one", "n")], keys=["feed"])
    return counted.select("reading_id", "feed", "n")
