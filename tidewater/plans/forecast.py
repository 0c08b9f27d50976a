"""Level forecasts from each sensor's daily pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import readings

#: 2026-03-23 00:00 UTC, in seconds.
CUT_OFF = 1_774_224_000
HOUR = 3600
#: A reading whose own clock is further off than this says nothing about the hour of the day.
CLOCK_ERROR = 30 * 24 * HOUR


def level_forecast(spark: SparkSession, tables: str, cut_off: int = CUT_OFF, days: int = 7) -> DataFrame:
    """The level expected of each sensor in every hour of the ``days`` after ``cut_off``.

    It is the sensor's median level at that hour of the day, over readings that arrived before
    the cut-off, or its median over all hours where it has none at that hour.
    """
    seen = readings(spark, tables).where(F.col("ingest_ts") < F.timestamp_seconds(F.lit(cut_off)))
    seen = seen.where("sensor_id is not null and ts is not null and vc is not null and vc != -1")
    arrived = F.unix_seconds("ingest_ts")
    timed = F.col("ts").between(arrived - CLOCK_ERROR, arrived + CLOCK_ERROR)
    hour = F.when(timed, F.floor(F.pmod("ts", F.lit(24 * HOUR)) / HOUR)).alias("hour")
    # Counts per level come first: medians then read a few rows a sensor, however many arrived.
    levels = seen.groupBy("sensor_id", hour, "vc").agg(F.count("*").alias("n"))
    usual = F.expr("percentile(vc, 0.5, n)")
    overall = levels.groupBy("sensor_id").agg(usual.alias("overall"))
    hourly = levels.where("hour is not null").groupBy("sensor_id", "hour").agg(usual.alias("at_hour"))

    starts = F.explode(F.sequence(F.lit(cut_off), F.lit(cut_off + (days * 24 - 1) * HOUR), F.lit(HOUR)))
    grid = overall.select("sensor_id", "overall", starts.alias("start"))
    grid = grid.withColumn("hour", F.floor(F.pmod("start", F.lit(24 * HOUR)) / HOUR))
    expected = F.coalesce("at_hour", "overall").alias("level_forecast")
    return grid.join(hourly, ["sensor_id", "hour"], "left").select(
        "sensor_id", F.timestamp_seconds("start").alias("hour_start"), expected
    )
