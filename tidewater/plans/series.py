"""Even series of levels, and levels that don't fit a sensor's day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.times import DAY, within_years
from tidewater.operators.scan import Agg, running
from tidewater.sources.tables import readings

HOUR = 3600


def sound(rows: DataFrame) -> DataFrame:
    """Readings with a sensor, a level that is no fault code, and a time in the years 1971 to 9998."""
    own = rows.where("sensor_id is not null and ts is not null and vc is not null and vc != -1")
    return own.where(within_years(F.col("ts"), 1971, 9998))


def sound_readings(spark: SparkSession, tables: str) -> DataFrame:
    return sound(readings(spark, tables))


def with_previous(rows: DataFrame, value: str) -> DataFrame:
    """Each row of a sensor with the time and ``value`` of the one before it, as ``prev_ts`` and ``prev``.

    ``ts`` must be unique within a sensor.
    """
    timed = rows.withColumn("_at", F.timestamp_seconds("ts"))
    found = running(timed, ["_at"], [Agg("last", "ts", "prev_ts"), Agg("last", value, "prev")], keys=["sensor_id"], inclusive=False)
    return found.drop("_at")


def level_series(spark: SparkSession, tables: str, step: int = 900, longest: int = 6 * HOUR) -> DataFrame:
    """One level per sensor every ``step`` seconds, on the straight line between neighbouring readings.

    Readings more than ``longest`` seconds apart leave a gap.
    """
    last = F.max(F.struct("ingest_ts", "reading_id", "vc"))["vc"].alias("vc")
    own = with_previous(sound_readings(spark, tables).groupBy("sensor_id", "ts").agg(last), "vc")
    joined = F.coalesce(F.col("ts") - F.col("prev_ts") <= longest, F.lit(False))
    first = F.when(joined, F.floor(F.col("prev_ts") / step) + 1).otherwise(F.ceil(F.col("ts") / step))
    numbers = own.withColumns({"first": first, "final": F.floor(F.col("ts") / step)}).where("first <= final")
    slots = numbers.withColumn("number", F.explode(F.sequence("first", "final"))).withColumn("slot", F.col("number") * step)
    rise = (F.col("vc").cast("double") - F.col("prev")) * (F.col("slot") - F.col("prev_ts")) / (F.col("ts") - F.col("prev_ts"))
    between = F.least(F.greatest(F.col("prev") + rise, F.least("vc", "prev")), F.greatest("vc", "prev"))
    level = F.when(F.col("slot") == F.col("ts"), F.col("vc")).otherwise(between).cast("double")
    return slots.select("sensor_id", F.timestamp_seconds("slot").alias("slot"), level.alias("level"))


def unusual_levels(spark: SparkSession, tables: str, spread: float = 6.0) -> DataFrame:
    """Readings further from their sensor's usual level at that hour than ``spread`` usual distances.

    The usual level is the median over all days of an hour and the hours beside it; the usual
    distance is the sensor's median distance from it, taken as 1 at least. Both are computed from
    counts per hour and level, so a sensor with very many readings needs no more memory.
    """
    own = readings(spark, tables).where("sensor_id is not null and ts is not null and vc is not null and vc != -1 and ts != 0")
    own = own.select("reading_id", "sensor_id", "ts", "vc", F.floor(F.pmod("ts", F.lit(DAY)) / HOUR).alias("hour"))
    counts = own.groupBy("sensor_id", "hour", "vc").agg(F.count("*").alias("n"))
    near = counts.withColumn("hour", F.explode(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda d: F.pmod(F.col("hour") + d, F.lit(24)))))
    usual = near.groupBy("sensor_id", "hour").agg(F.expr("percentile(vc, 0.5, n)").alias("expected_vc"))
    away = counts.join(usual, ["sensor_id", "hour"]).withColumn("away", F.abs(F.col("vc") - F.col("expected_vc")))
    limits = away.groupBy("sensor_id").agg(F.greatest(F.expr("percentile(away, 0.5, n)"), F.lit(1.0)).alias("usual_distance"))
    expected = usual.join(limits, "sensor_id")
    found = own.join(expected, ["sensor_id", "hour"]).where(F.abs(F.col("vc") - F.col("expected_vc")) > F.col("usual_distance") * spread)
    return found.select("reading_id", "sensor_id", "ts", "vc", "expected_vc")
