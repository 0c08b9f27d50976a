"""Alarms with levels of each gauge's own."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.machines import run_machine
from tidewater.sources.tables import readings

#: 2026-03-09 00:00 UTC, in seconds: readings before it calibrate the gauges.
FIRST_ALARMS = 1_773_014_400

ORDER = ["ts", "ingest_ts", "reading_id"]


def level_shares(levels: DataFrame, shares: dict[str, int]) -> DataFrame:
    """Per sensor, for each name the smallest level that at least so many percent don't exceed.

    Readings are counted per level first, so a sensor's window holds its distinct levels only.
    """
    counts = levels.groupBy("sensor_id", "vc").agg(F.count("*").alias("n"))
    upto = counts.withColumn("upto", F.sum("n").over(Window.partitionBy("sensor_id").orderBy("vc")))
    whole = upto.withColumn("whole", F.sum("n").over(Window.partitionBy("sensor_id")))
    reached = {name: F.min(F.when(F.col("upto") * 100 >= F.col("whole") * share, F.col("vc"))) for name, share in shares.items()}
    return whole.groupBy("sensor_id").agg(*(level.alias(name) for name, level in reached.items()))


def on_off_rule() -> Column:
    """Off (0) turns on (1) above ``on_level``; on turns off at ``off_level`` or below."""
    return F.array(F.when(F.col("vc") > F.col("on_level"), 1).otherwise(0), F.when(F.col("vc") <= F.col("off_level"), 0).otherwise(1))


def gauge_alarms(spark: SparkSession, tables: str, rule: Callable[[], Column] = on_off_rule) -> DataFrame:
    """Alarms of gauges that stay on until the water has clearly fallen.

    A gauge's readings up to `FIRST_ALARMS` set its ``on_level`` (95 % don't exceed it) and
    ``off_level`` (75 %). Another ``rule`` may use any column of the readings and these two: it
    gives the next state for each state, see `run_machine`; 0 is off, and every stay in another
    state is an alarm.
    """
    own = readings(spark, tables).where("sensor_id is not null and ts is not null and vc is not null and vc != -1 and ts != 0")
    levels = level_shares(own.where(F.col("ts") < FIRST_ALARMS), {"on_level": 95, "off_level": 75})
    rows = own.where(F.col("ts") >= FIRST_ALARMS).join(levels, "sensor_id")
    placed = run_machine(rows, ["sensor_id"], ORDER, rule())

    on = F.col("state") != 0
    # The reading that ends a stay opens the next turn, but tells when this one was cleared.
    ended = placed.withColumn("alarm", F.explode(F.when(F.col("changed"), F.array(F.col("turn") - 1, "turn")).otherwise(F.array("turn"))))
    here = F.col("alarm") == F.col("turn")
    alarms = ended.groupBy("sensor_id", "on_level", "off_level", "alarm").agg(
        F.min(F.when(here & on, F.struct(*ORDER))).alias("raised"),
        F.min(F.when(~here, F.col("ts"))).alias("cleared_ts"),
        F.count_if(here & on).alias("cnt"),
        F.max(F.when(here & on, F.col("vc"))).alias("peak_vc"),
    )
    return alarms.where("cnt > 0").select(
        "sensor_id",
        "on_level",
        "off_level",
        F.col("raised.reading_id").alias("first_reading_id"),
        F.col("raised.ts").alias("raised_ts"),
        "cleared_ts",
        "cnt",
        "peak_vc",
    )
