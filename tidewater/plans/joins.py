"""Join jobs between level readings, flow readings and site tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import interval_join as interval_pairs
from tidewater.operators.joins import window_join as window_pairs
from tidewater.operators.scan import Agg, running
from tidewater.sources.tables import flow_readings, readings, sensor_tags

def _levels(spark: SparkSession, tables: str) -> DataFrame:
    return readings(spark, tables).where(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull())


def _flows(spark: SparkSession, tables: str) -> DataFrame:
    f = flow_readings(spark, tables).where(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull())
    return f.select("flow_id", F.col("sensor_id").alias("f_sensor_id"), F.col("ts").alias("flow_ts"), "flow", F.col("ingest_ts").alias("f_ingest_ts"))


def full_history_join(spark: SparkSession, tables: str) -> DataFrame:
    """Every reading paired with every tag of the same sensor; each pair once.

    Spark picks a broadcast of the tags when their size estimate is small and otherwise a
    sort-merge join whose hot-key partitions adaptive execution splits.
    """
    r = readings(spark, tables).select("reading_id", "sensor_id", "vc")
    t = sensor_tags(spark, tables).select("tag_id", F.col("sensor_id").alias("t_sensor_id"), "tag")
    joined = r.join(t, r["sensor_id"] == t["t_sensor_id"], "inner")
    return joined.select("reading_id", "tag_id", "sensor_id", "vc", "tag")


def window_join(spark: SparkSession, tables: str, size: int = 5) -> DataFrame:
    """Level and flow readings of one sensor in the same 5 s tumbling event-time window."""
    left = _levels(spark, tables).select("reading_id", "sensor_id", "ts", "vc")
    right = _flows(spark, tables).select("flow_id", F.col("f_sensor_id").alias("_rs"), "flow_ts", "flow")
    joined = window_pairs(left, right, "sensor_id", "_rs", "ts", "flow_ts", size)
    return joined.select(
        "reading_id",
        "flow_id",
        "sensor_id",
        F.timestamp_seconds("window_start_s").alias("window_start"),
        "ts",
        "flow_ts",
        "vc",
        "flow",
    )


def interval_join(spark: SparkSession, tables: str, lower: int = -4, upper: int = 2) -> DataFrame:
    """Each level reading with the same sensor's flow readings from 4 s before to 2 s after."""
    left = _levels(spark, tables).select("reading_id", "sensor_id", "ts", "vc")
    right = _flows(spark, tables).select("flow_id", F.col("f_sensor_id").alias("sensor_id"), "flow_ts", "flow")
    pairs = interval_pairs(left, right, "sensor_id", "ts", "flow_ts", lower, upper)
    return pairs.select("reading_id", "flow_id", left["sensor_id"], "ts", "flow_ts", "vc", "flow")


def merged_log(levels: DataFrame, flows: DataFrame) -> DataFrame:
    """Level and flow readings with a sensor and a ts as one log; ``_side`` is 0 for levels, 1 for flows."""
    no_value = F.lit(None).cast("int")
    left = levels.select(
        F.lit(0).alias("_side"), F.col("reading_id").alias("_id"), "sensor_id", "ts", "ingest_ts", "vc", no_value.alias("flow")
    )
    right = flows.select(
        F.lit(1).alias("_side"), F.col("flow_id").alias("_id"), "sensor_id", "ts", "ingest_ts", no_value.alias("vc"), "flow"
    )
    return left.unionByName(right).where("sensor_id IS NOT NULL AND ts IS NOT NULL")


def mark_late(log: DataFrame, delay: int = 3, level_mark: int | None = None, flow_mark: int | None = None) -> DataFrame:
    """Add ``_late`` to a merged log taken in arrival order (ingest_ts, readings first, then id).

    A row is late when both sides have earlier arrivals and its ts is below the smaller of the
    two watermarks, each ``delay`` seconds behind its side's largest earlier ts. The marks are the
    largest ts of each side before this log, if there was any.
    """
    sides = {"_lts": F.when(F.col("_side") == 0, F.col("ts")), "_rts": F.when(F.col("_side") == 1, F.col("ts"))}
    largest = [Agg("max", "_lts", "_L"), Agg("max", "_rts", "_R")]
    marked = running(log.withColumns(sides), ["ingest_ts", "_side", "_id"], largest, inclusive=False)
    level = F.greatest("_L", F.lit(level_mark).cast("bigint"))
    flow = F.greatest("_R", F.lit(flow_mark).cast("bigint"))
    late = level.isNotNull() & flow.isNotNull() & (F.col("ts") <= F.least(level, flow) - F.lit(delay + 1))
    return marked.withColumn("_late", late).drop("_lts", "_rts", "_L", "_R")


def log_levels(log: DataFrame) -> DataFrame:
    """The level readings of a merged log."""
    return log.where("_side = 0").drop("_side", "flow").withColumnRenamed("_id", "reading_id")


def log_flows(log: DataFrame) -> DataFrame:
    """The flow readings of a merged log."""
    return log.where("_side = 1").drop("_side", "vc").withColumnsRenamed({"_id": "flow_id", "ts": "flow_ts"})


def interval_join_late_outputs(
    spark: SparkSession, tables: str, bound: int = 2, delay: int = 3
) -> dict[str, DataFrame]:
    """Interval join of on-time rows, plus per-side outputs of rows that arrived too late."""
    marked = mark_late(merged_log(readings(spark, tables), flow_readings(spark, tables)), delay)
    left = log_levels(marked.where("NOT _late")).select("reading_id", "sensor_id", "ts", "vc")
    right = log_flows(marked.where("NOT _late")).select("flow_id", "sensor_id", "flow_ts", "flow")
    pairs = interval_pairs(left, right, "sensor_id", "ts", "flow_ts", -bound, bound)
    return {
        "joined": pairs.select("reading_id", "flow_id", left["sensor_id"], "ts", "flow_ts", "vc", "flow"),
        "left_late": log_levels(marked.where("_late")).drop("_late"),
        "right_late": log_flows(marked.where("_late")).drop("_late"),
    }


def interval_join_late(spark: SparkSession, tables: str) -> DataFrame:
    """The joined output of the late-aware interval join."""
    return interval_join_late_outputs(spark, tables)["joined"]


def interval_join_left_late(spark: SparkSession, tables: str) -> DataFrame:
    """Level readings that arrived too late to join."""
    return interval_join_late_outputs(spark, tables)["left_late"].select("reading_id", "sensor_id", "ts", "vc", "ingest_ts")


def interval_join_right_late(spark: SparkSession, tables: str) -> DataFrame:
    """Flow readings that arrived too late to join."""
    return interval_join_late_outputs(spark, tables)["right_late"].select(
        "flow_id", "sensor_id", "flow_ts", "flow", "ingest_ts"
    )
