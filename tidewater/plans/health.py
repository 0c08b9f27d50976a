"""Gauge health reports: silences between arrivals and hourly level and flow side by side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.scan import Agg, running
from tidewater.plans.alerts import valid_thresholds
from tidewater.sources.tables import flow_readings, readings, sensor_tags, threshold_updates

ARRIVAL = ["ingest_ts", "reading_id"]


def sensor_silences(spark: SparkSession, tables: str, long_gap_s: int = 300) -> DataFrame:
    """Per sensor: readings, the longest silence between consecutive arrivals, and how many
    silences exceeded ``long_gap_s`` seconds.

    The previous arrival of each reading comes from the ordered scan, so a hot sensor is
    split over many tasks; the per-sensor report is then a partial and final aggregation.
    """
    r = readings(spark, tables).where(F.col("sensor_id").isNotNull()).select("reading_id", "sensor_id", "ingest_ts")
    prev = running(r, ARRIVAL, [Agg("last", "ingest_ts", "_prev")], keys=["sensor_id"], inclusive=False)
    gap = (F.unix_micros("ingest_ts") - F.unix_micros("_prev")) / F.lit(1_000_000.0)
    withgap = prev.withColumn("_gap", gap)
    return withgap.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max("_gap").alias("longest_gap_s"),
        F.count(F.when(F.col("_gap") > long_gap_s, 1)).alias("long_gaps"),
    )


def hourly_level_flow(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor and event-time hour: level readings and mean level beside flow readings and
    total flow, for comparing each gauge with its flow meter.

    Each table is aggregated on its own first; only the two small hourly tables are joined.
    """
    hour = (F.col("ts") - F.pmod(F.col("ts"), F.lit(3600))).alias("hour_s")
    lv = (
        readings(spark, tables)
        .where(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("sensor_id", hour)
        .agg(F.count("vc").alias("level_cnt"), F.avg("vc").alias("vc_avg"))
    )
    fl = (
        flow_readings(spark, tables)
        .where(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("sensor_id", hour)
        .agg(F.count("flow").alias("flow_cnt"), F.sum(F.col("flow").cast("bigint")).alias("flow_sum"))
    )
    both = lv.join(fl, ["sensor_id", "hour_s"], "full_outer")
    return both.select(
        "sensor_id",
        F.timestamp_seconds("hour_s").alias("hour"),
        F.coalesce("level_cnt", F.lit(0)).alias("level_cnt"),
        "vc_avg",
        F.coalesce("flow_cnt", F.lit(0)).alias("flow_cnt"),
        "flow_sum",
    )


def feed_silences(spark: SparkSession, tables: str, min_gap_s: int = 3600) -> DataFrame:
    """Every silence of a gateway feed longer than ``min_gap_s`` seconds between two
    consecutive arrivals: when it began and ended and how long it lasted.

    Feeds are few and large, so each feed's previous arrival comes from the ordered scan,
    which splits a feed over many tasks.
    """
    r = readings(spark, tables).select("reading_id", "feed", "ingest_ts")
    prev = running(r, ARRIVAL, [Agg("last", "ingest_ts", "_prev")], keys=["feed"], inclusive=False)
    gap = (F.unix_micros("ingest_ts") - F.unix_micros("_prev")) / F.lit(1_000_000.0)
    out = prev.withColumn("silence_s", gap).where(F.col("silence_s") > min_gap_s)
    return out.select(
        "feed",
        F.col("_prev").alias("silence_start"),
        F.col("ingest_ts").alias("silence_end"),
        "silence_s",
        F.col("reading_id").alias("next_reading_id"),
    )


def site_status_board(spark: SparkSession, tables: str, default_threshold: int = 10) -> DataFrame:
    """One row per sensor: site name, latest level and flow, threshold in force and alarm state.

    Latest means newest by event time, so a late row never replaces a newer one. Each table is
    reduced to one row per sensor by partial aggregation before the three are joined.
    """

    def newest(rows: DataFrame, valid: Column, *columns: str) -> DataFrame:
        """Per sensor, the greatest struct of ``columns`` among valid rows; null if there is none."""
        found = F.max(F.when(valid, F.struct(*columns))).alias(columns[-1])
        return rows.where("sensor_id is not null").groupBy("sensor_id").agg(found)

    level_ok = F.col("ts").isNotNull() & F.col("vc").isNotNull() & (F.col("vc") != -1)
    flow_ok = F.col("ts").isNotNull() & F.col("flow").isNotNull() & (F.col("flow") != -1)
    levels = newest(readings(spark, tables), level_ok, "ts", "ingest_ts", "reading_id", "vc")
    flows = newest(flow_readings(spark, tables), flow_ok, "ts", "ingest_ts", "flow_id", "flow")
    sites = newest(sensor_tags(spark, tables), F.col("tag").isNotNull(), "tagged_at", "tag_id", "tag")
    rules = valid_thresholds(threshold_updates(spark, tables))
    in_force = rules.select(F.max(F.struct("sent_at", "update_id", "threshold"))["threshold"]).scalar()

    board = levels.join(flows, "sensor_id", "full_outer").join(sites, "sensor_id", "full_outer")
    board = board.withColumn("threshold", F.coalesce(in_force, F.lit(default_threshold)).cast("int"))
    return board.select(
        "sensor_id",
        F.col("tag.tag").alias("site"),
        F.col("vc.vc").alias("level"),
        F.col("vc.ts").alias("level_ts"),
        F.col("flow.flow").alias("flow"),
        F.col("flow.ts").alias("flow_ts"),
        "threshold",
        (F.col("vc.vc") > F.col("threshold")).alias("alarm"),
    )


def _delay_us() -> Column:
    """Arrival minus event time in microseconds, exact for any event time."""
    return F.unix_micros("ingest_ts").cast("decimal(20,0)") - F.col("ts").cast("decimal(20,0)") * 1_000_000


def sensor_health_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor and UTC day of arrival: rows, redeliveries, faults, active hours and delays.

    The first arrival of a reading is a minimum over its copies, so a reading sent very often
    never gathers in one task; all other copies are redeliveries.
    """
    r = readings(spark, tables).where("sensor_id is not null")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingest_ts") / 86400).cast("int")).alias("day")
    hour = F.floor(F.pmod(F.unix_seconds("ingest_ts"), F.lit(86400)) / 3600).cast("int")
    daily = r.groupBy("sensor_id", day).agg(
        F.count("*").alias("received"),
        F.count_if(F.col("vc").isNull()).alias("missing"),
        F.count_if(F.col("vc") == -1).alias("faults"),
        F.count_if(F.col("ts") == 0).alias("clock_resets"),
        F.size(F.collect_set(hour)).cast("bigint").alias("active_hours"),
    )
    first = r.groupBy("sensor_id", "ts", "vc", "feed").agg(F.min("ingest_ts").alias("ingest_ts"))
    delay = F.when(F.col("ts") != 0, _delay_us()).alias("delay")
    first = first.select("sensor_id", day, delay).groupBy("sensor_id", "day").agg(
        F.count("*").alias("firsts"),
        (F.sum("delay").cast("double") / F.count("delay") / 1000).alias("mean_delay_ms"),
        (F.max("delay").cast("double") / 1000).alias("max_delay_ms"),
    )
    again = (F.col("received") - F.coalesce("firsts", F.lit(0))).alias("redelivered")
    return daily.join(first, ["sensor_id", "day"], "left").select(
        "sensor_id", "day", "received", again, "missing", "faults", "clock_resets", "active_hours", "mean_delay_ms", "max_delay_ms"
    )


def feed_backlog_report(spark: SparkSession, tables: str, silence_s: int = 3600) -> DataFrame:
    """Bursts in which a gateway feed delivers what it held back while it was silent.

    A silence is a gap of more than ``silence_s`` seconds between prompt rows, those at most
    that late. Its backlog arrives from then until ``silence_s`` after its end, with event times
    above all prompt ones before it. Silences meet rows by feed and hour of arrival, so a busy
    feed is spread over many tasks.
    """
    r = readings(spark, tables).where("ts is not null").select("reading_id", "feed", "ts", "ingest_ts", _delay_us().alias("delay"))
    prompt = r.where(F.col("delay").between(0, silence_s * 1_000_000))
    before = [Agg("last", "ingest_ts", "silence_start"), Agg("max", "ts", "_newest")]
    prompt = running(prompt, ARRIVAL, before, keys=["feed"], inclusive=False)
    start, end = F.unix_micros("silence_start"), F.unix_micros("ingest_ts")
    silences = prompt.where(end - start > silence_s * 1_000_000)
    hours = F.sequence(F.floor(start / 3_600_000_000), F.floor((end + silence_s * 1_000_000) / 3_600_000_000))
    silences = silences.select("feed", "silence_start", F.col("ingest_ts").alias("silence_end"), "_newest", F.explode(hours).alias("_hour"))

    rows = r.select("feed", "ts", "ingest_ts", "delay", F.floor(F.unix_micros("ingest_ts") / 3_600_000_000).alias("_hour"))
    arrived, until = F.unix_micros("ingest_ts"), F.unix_micros("silence_end")
    held = (F.col("ingest_ts") > F.col("silence_start")) & (arrived <= until + silence_s * 1_000_000)
    held &= (F.col("ts") > F.col("_newest")) & (F.col("ts") < until / F.lit(1_000_000))
    bursts = rows.join(silences, ["feed", "_hour"]).where(held).groupBy("feed", "silence_start", "silence_end").agg(
        F.min("ingest_ts").alias("burst_start"),
        F.max("ingest_ts").alias("burst_end"),
        F.count("*").alias("cnt"),
        (F.sum("delay").cast("double") / F.count("delay") / 1_000_000).alias("mean_delay_s"),
        (F.max("delay").cast("double") / 1_000_000).alias("max_delay_s"),
    )
    return bursts.where("cnt >= 2")
