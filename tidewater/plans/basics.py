"""Stateless jobs over the readings: projection, filtering, fan-out, merging and layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import partitioning as part
from tidewater.operators.lateness import event_time
from tidewater.operators.transforms import (
    conditional_values,
    keep_key,
    labelled,
    parity_branches,
    route,
    split_routes,
    union_all,
    with_alerts,
)
from tidewater.operators.udfs import Increment, map_with_setup
from tidewater.sources.tables import flow_readings, readings, threshold_updates

HOT = "ws-0000001"
SECOND = "ws-0000002"
READING = ["reading_id", "sensor_id", "ts", "vc"]
SHARDED = ["reading_id", "sensor_id", "vc", "shard"]


def project_sensor_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading mapped to its sensor name."""
    return readings(spark, tables).select("reading_id", "sensor_id")


def filter_sensor(spark: SparkSession, tables: str, sensor: str = HOT) -> DataFrame:
    """The readings of one sensor, matched exactly."""
    return keep_key(readings(spark, tables), "sensor_id", sensor).select(*READING)


def flat_map_conditional(spark: SparkSession, tables: str, a: str = HOT, b: str = SECOND) -> DataFrame:
    """The level for sensor ``a``, time then level for ``b``, nothing for others."""
    return conditional_values(readings(spark, tables), "sensor_id", {a: ["vc"], b: ["ts", "vc"]}, "reading_id")


def split_even_odd(spark: SparkSession, tables: str) -> DataFrame:
    """Even and odd levels as two independently filtered, labelled outputs."""
    branches = parity_branches(readings(spark, tables), "vc", ["reading_id", "vc"])
    return labelled(branches, ["reading_id", "vc"], label="branch")


def route_outputs(spark: SparkSession, tables: str, a: str = HOT, b: str = SECOND) -> dict[str, DataFrame]:
    """One frame per route (``a``, ``b``, ``main``), all cut from one routed pass."""
    routed = route(readings(spark, tables).select(*READING), "sensor_id", [a, b])
    return split_routes(routed.select("route", *READING), [a, b, "main"])


def route_side_outputs(spark: SparkSession, tables: str, a: str = HOT, b: str = SECOND) -> DataFrame:
    """Every reading with the route it was sent to; the first matching route wins."""
    return route(readings(spark, tables).select(*READING), "sensor_id", [a, b]).select("route", *READING)


def labelled_outputs(spark: SparkSession, tables: str, threshold: int = 10) -> DataFrame:
    """All readings as ``main`` and over-threshold readings as ``alert``, in one labelled table."""
    r = readings(spark, tables).select(*READING)
    outs = with_alerts(r, F.col("vc") > threshold, READING)
    return labelled(outs, READING)


def union_streams(spark: SparkSession, tables: str) -> DataFrame:
    """Level and flow readings merged into one stream of sensor values."""
    levels = readings(spark, tables).select(
        F.lit("level").alias("source"), F.col("reading_id").alias("id"), "sensor_id", "ts", F.col("vc").alias("value")
    )
    flows = flow_readings(spark, tables).select(
        F.lit("flow").alias("source"), F.col("flow_id").alias("id"), "sensor_id", "ts", F.col("flow").alias("value")
    )
    return union_all([levels, flows])


def connect_co_map(spark: SparkSession, tables: str) -> DataFrame:
    """Integer levels and text threshold messages, each mapped to one common text output."""
    levels = readings(spark, tables).select(
        F.lit("reading").alias("side"), F.col("reading_id").alias("id"), F.col("vc").cast("string").alias("text")
    )
    updates = threshold_updates(spark, tables).select(
        F.lit("update").alias("side"), F.col("update_id").alias("id"), F.col("value").alias("text")
    )
    return levels.unionByName(updates)


def event_time_stamping(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading with its event-time timestamp from ``ts`` seconds."""
    return readings(spark, tables).select("reading_id", "sensor_id", "vc", event_time("ts").alias("event_time"))


def rich_map_increment(spark: SparkSession, tables: str) -> DataFrame:
    """Level plus one, in a function set up and torn down once per task."""
    r = readings(spark, tables).select("reading_id", "vc")
    schema = "reading_id bigint, vc_plus_one bigint, task int"
    return map_with_setup(r, Increment, schema)


def partition_by_key(spark: SparkSession, tables: str, n: int = 8) -> DataFrame:
    """All rows of one sensor on one shard."""
    return part.by_key(readings(spark, tables), n, "sensor_id").select(*SHARDED)


def partition_random(spark: SparkSession, tables: str, n: int = 8, seed: int = 42) -> DataFrame:
    """Seeded random spread over ``n`` shards."""
    return part.random_spread(readings(spark, tables), n, "reading_id", seed).select(*SHARDED)


def partition_round_robin(spark: SparkSession, tables: str, n: int = 8) -> DataFrame:
    """Round-robin rebalance over ``n`` shards."""
    return part.round_robin(readings(spark, tables), n).select(*SHARDED)


def partition_rescale(spark: SparkSession, tables: str, n: int = 8) -> DataFrame:
    """Change the shard count of the readings to ``n``."""
    return part.rescale(readings(spark, tables), n).select(*SHARDED)


def partition_replicate(spark: SparkSession, tables: str, n: int = 8) -> DataFrame:
    """The threshold updates copied to every one of ``n`` shards."""
    return part.replicate(threshold_updates(spark, tables), n).select(F.col("shard").cast("int"), "update_id", "value")


def partition_single(spark: SparkSession, tables: str) -> DataFrame:
    """All readings gathered into shard 0."""
    return part.single(readings(spark, tables)).select(*SHARDED)


def partition_by_string_hash(spark: SparkSession, tables: str, n: int = 8) -> DataFrame:
    """Shard by the 32-bit string hash of the sensor name."""
    return part.by_string_hash(readings(spark, tables), n, "sensor_id").select(*SHARDED)


def partition_by_modulo(spark: SparkSession, tables: str, n: int = 8) -> DataFrame:
    """Shard by level modulo ``n``."""
    return part.by_modulo(readings(spark, tables), n, "vc").select(*SHARDED)
