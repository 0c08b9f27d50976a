"""A published daily report of levels per site, revised as readings arrive."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.times import local_day
from tidewater.plans.series import sound_readings
from tidewater.session import checkpoint, ensure_checkpoint_dir
from tidewater.sinks.published import is_published, publish, published
from tidewater.sources.tables import sensor_tags

READING = ["sensor_id", "ts", "vc"]


def site_spans(tags: DataFrame) -> DataFrame:
    """From when until when each sensor was at which site; the last tag has no end."""
    later = Window.partitionBy("sensor_id").orderBy("tagged_at", "tag_id")
    named = tags.where("tag is not null and sensor_id is not null")
    return named.select("sensor_id", F.trim("tag").alias("site"), F.col("tagged_at").alias("since"), F.lead("tagged_at").over(later).alias("until"))


def daily_levels(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """Readings (sensor_id, ts, vc, day) summed up per day and the site that their sensor had then."""
    at, own = F.timestamp_seconds("ts"), spans.withColumnRenamed("sensor_id", "of_sensor")
    there = (rows["sensor_id"] == own["of_sensor"]) & (at >= own["since"]) & (own["until"].isNull() | (at < own["until"]))
    placed = rows.join(own, there, "left").withColumn("site", F.coalesce("site", F.lit("")))
    # Sensors are counted in a second step, so that the first one shares out the rows of a busy site.
    sensors = placed.groupBy("site", "day", "sensor_id").agg(
        F.count("*").alias("n"), F.min("vc").alias("low"), F.sum("vc").alias("total"), F.max("vc").alias("high")
    )
    return sensors.groupBy("site", "day").agg(
        F.count("*").alias("sensors"),
        F.sum("n").alias("cnt"),
        F.min("low").alias("min_vc"),
        (F.sum("total") / F.sum("n")).alias("mean_vc"),
        F.max("high").alias("max_vc"),
    )


def update_site_report(rows: DataFrame, tags: DataFrame, path: str, update: int) -> None:
    """Take readings into the report at ``path``: all days that they fall on are written anew.

    Readings equal in sensor, time and level count once over all updates. An ``update`` that is
    repeated changes nothing.
    """
    spark = rows.sparkSession
    if is_published(spark, path, update):
        return
    fresh = rows.select(*READING, local_day(F.col("ts")).alias("day")).distinct()
    before = published(spark, path, "readings")
    if before is not None:
        fresh = fresh.join(before, [*READING, "day"], "left_anti")
    fresh = whole = checkpoint(fresh)
    if before is not None:
        whole = fresh.union(before.select(*fresh.columns).join(fresh.select("day").distinct(), "day", "left_semi").select(*fresh.columns))
    publish({"readings": fresh, "report": daily_levels(whole, site_spans(tags))}, path, update)


def site_report(spark: SparkSession, path: str) -> DataFrame:
    """The report as it stands: each day as the last update that touched it left it."""
    rows = published(spark, path, "report")
    latest = rows.groupBy("day").agg(F.max("update").alias("update"))
    return rows.join(latest, ["day", "update"]).select("site", "day", "sensors", "cnt", "min_vc", "mean_vc", "max_vc")


def site_daily_report(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """The report after all stored readings, published at ``path`` or in a new folder."""
    path = path or f"{ensure_checkpoint_dir(spark)}/site-report-{uuid4()}"
    update_site_report(sound_readings(spark, tables), sensor_tags(spark, tables), path, 0)
    return site_report(spark, path)
