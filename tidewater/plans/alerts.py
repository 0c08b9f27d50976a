"""Alerting jobs over the readings: fixed, operator-set and jump thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import strict_integer
from tidewater.operators.joins import as_of_latest
from tidewater.operators.scan import Agg, running
from tidewater.operators.transforms import with_alerts
from tidewater.sources.tables import readings, threshold_updates

ARRIVAL = ["ingest_ts", "reading_id"]
ALERT_COLUMNS = ["reading_id", "sensor_id", "ts", "vc"]


def threshold_alert_outputs(spark: SparkSession, tables: str, threshold: int = 10) -> dict[str, DataFrame]:
    """Every reading unchanged as ``main``, and readings with ``vc > threshold`` as ``alert``."""
    return with_alerts(readings(spark, tables), F.col("vc") > threshold, ALERT_COLUMNS)


def threshold_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """The alert output: readings whose level exceeds 10."""
    return threshold_alert_outputs(spark, tables)["alert"]


def valid_thresholds(updates: DataFrame) -> DataFrame:
    """Updates whose text is a strict 32-bit integer, with the parsed ``threshold``."""
    parsed = updates.withColumn("threshold", strict_integer("value", "int"))
    return parsed.where(F.col("threshold").isNotNull())


def dynamic_threshold_alerts(spark: SparkSession, tables: str, default: int = 10) -> DataFrame:
    """Alerts against the threshold most recently set at or before each reading's arrival."""
    r = readings(spark, tables).where(F.col("vc").isNotNull()).select(*ALERT_COLUMNS, "ingest_ts")
    rules = valid_thresholds(threshold_updates(spark, tables)).select("update_id", "sent_at", "threshold")
    joined = as_of_latest(r, "ingest_ts", "reading_id", rules, "sent_at", "update_id", "threshold", "_t")
    out = joined.withColumn("threshold", F.coalesce(F.col("_t"), F.lit(default)).cast("int"))
    return out.where(F.col("vc") > F.col("threshold")).select(*ALERT_COLUMNS, "threshold")


def _jump_rows(spark: SparkSession, tables: str) -> DataFrame:
    r = readings(spark, tables).where(F.col("sensor_id").isNotNull() & F.col("vc").isNotNull())
    return r.select(*ALERT_COLUMNS, "ingest_ts")


def jump_alerts(spark: SparkSession, tables: str, jump: int = 10) -> DataFrame:
    """Readings whose level differs by more than ``jump`` from the sensor's previous one.

    The previous level is the last value of the sensor's state; a sensor with no earlier
    reading counts as 0.
    """
    scanned = running(_jump_rows(spark, tables), ARRIVAL, [Agg("last", "vc", "_prev")], keys=["sensor_id"], inclusive=False)
    prev = F.coalesce(F.col("_prev"), F.lit(0))
    out = scanned.withColumn("prev_vc", prev.cast("int"))
    return out.where(F.abs(F.col("vc").cast("bigint") - F.col("prev_vc")) > jump).select(*ALERT_COLUMNS, "prev_vc")


def jump_alerts_ttl(spark: SparkSession, tables: str, jump: int = 10, ttl_s: int = 5) -> DataFrame:
    """Jump alerts where the remembered level expires ``ttl_s`` of arrival time after its write."""
    scanned = running(
        _jump_rows(spark, tables),
        ARRIVAL,
        [Agg("last", "vc", "_prev"), Agg("last", "ingest_ts", "_prev_at")],
        keys=["sensor_id"],
        inclusive=False,
    )
    fresh = F.unix_micros("ingest_ts") - F.unix_micros("_prev_at") < ttl_s * 1_000_000
    prev = F.when(F.col("_prev_at").isNotNull() & fresh, F.col("_prev")).otherwise(F.lit(0))
    out = scanned.withColumn("prev_vc", prev.cast("int"))
    return out.where(F.abs(F.col("vc").cast("bigint") - F.col("prev_vc")) > jump).select(*ALERT_COLUMNS, "prev_vc")


def valid_threshold_updates(spark: SparkSession, tables: str) -> DataFrame:
    """The operator updates that set a threshold, with the parsed value."""
    return valid_thresholds(threshold_updates(spark, tables)).select("update_id", "sent_at", "threshold")


def alert_episodes(spark: SparkSession, tables: str, default: int = 10) -> DataFrame:
    """Runs of neighbouring readings above the threshold in force, per sensor by event time.

    Each reading learns from the ordered scan how many readings that were not high come before
    it. High readings with one such number are an episode, and the next reading that is not
    high clears it, so an episode of any length is a plain aggregate.
    """
    r = readings(spark, tables).where("sensor_id is not null and ts is not null and vc is not null and vc != -1")
    rules = valid_thresholds(threshold_updates(spark, tables)).select("update_id", "sent_at", "threshold")
    ruled = as_of_latest(r.select(*ALERT_COLUMNS, "ingest_ts"), "ingest_ts", "reading_id", rules, "sent_at", "update_id", "threshold", "_t")
    high = F.col("vc") > F.coalesce("_t", F.lit(default))
    ruled = ruled.select(*ALERT_COLUMNS, "ingest_ts", high.alias("high"), F.when(~high, 1).alias("_calm"))
    order = ["ts", "ingest_ts", "reading_id"]
    placed = running(ruled, order, [Agg("count", "_calm", "_calms")], keys=["sensor_id"])
    episode = F.when(F.col("high"), F.col("_calms")).otherwise(F.col("_calms") - 1).alias("_episode")

    def of_high(value: Column) -> Column:
        return F.when(F.col("high"), value)

    found = placed.groupBy("sensor_id", episode).agg(
        F.min(of_high(F.struct(*order)))["reading_id"].alias("first_reading_id"),
        F.min(of_high(F.col("ts"))).alias("start_ts"),
        F.max(of_high(F.col("ts"))).alias("end_ts"),
        F.count_if("high").alias("cnt"),
        F.max(of_high(F.col("vc"))).alias("peak_vc"),
        F.min_by("ts", of_high(F.struct(-F.col("vc").cast("bigint"), F.col("ts")))).alias("peak_ts"),
        F.min(F.when(~F.col("high"), F.col("ts"))).alias("cleared_ts"),
    )
    return found.where("cnt > 0").drop("_episode")
