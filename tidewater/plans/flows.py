"""Volumes from flow meters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.times import DAY, ZONE_SECONDS, day_number, within_years
from tidewater.plans.series import HOUR, with_previous
from tidewater.sources.tables import flow_readings


def flow_volume_daily(spark: SparkSession, tables: str, longest: int = 6 * HOUR) -> DataFrame:
    """Litres through each meter per local day, and the seconds of the day with a known flow.

    A flow holds until the meter's next row, but for ``longest`` seconds at most.
    """
    own = flow_readings(spark, tables).where("sensor_id is not null and ts is not null and flow is not null and flow != -1")
    own = own.where(within_years(F.col("ts"), 1971, 9998))
    own = own.groupBy("sensor_id", "ts").agg(F.max(F.struct("ingest_ts", "flow_id", "flow"))["flow"].alias("flow"))
    # Every row ends the flow before it; a meter's last flow has no such row.
    held = with_previous(own, "flow").where("prev_ts is not null").select("sensor_id", F.col("prev_ts").alias("start"), F.col("ts").alias("end"), F.col("prev").alias("flow"))
    last = own.groupBy("sensor_id").agg(F.max(F.struct("ts", "flow")).alias("last"))
    held = held.union(last.select("sensor_id", "last.ts", F.col("last.ts") + longest, "last.flow"))
    held = held.withColumn("end", F.least("end", F.col("start") + longest))
    parts = held.withColumn("day", F.explode(F.sequence(day_number(F.col("start")), day_number(F.col("end") - 1))))
    midnight = F.col("day").cast("bigint") * DAY - ZONE_SECONDS
    parts = parts.withColumn("seconds", F.least("end", midnight + DAY) - F.greatest("start", midnight))
    return parts.groupBy("sensor_id", F.date_from_unix_date("day").alias("day")).agg(
        (F.sum(F.col("flow").cast("bigint") * F.col("seconds")) / 60).alias("litres"),
        F.sum("seconds").alias("metered_s"),
        F.max("flow").alias("peak_flow"),
    )
