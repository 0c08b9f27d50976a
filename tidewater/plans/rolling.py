"""Per-sensor rolling results, one row per reading in arrival order ``(ingest_ts, reading_id)``.

Rows with a null sensor_id or a null level are left out. "So far" means the sensor's
remaining rows up to and including the current one. Sums are ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.rolling import arg_extreme, rolling, running_histogram, running_top_k
from tidewater.operators.scan import Agg
from tidewater.sources.tables import flow_readings, readings

ARRIVAL = ["ingest_ts", "reading_id"]


def _sensor_rows(spark: SparkSession, tables: str) -> DataFrame:
    r = readings(spark, tables).where(F.col("sensor_id").isNotNull() & F.col("vc").isNotNull())
    return r.select("reading_id", "sensor_id", "ts", F.col("vc"), "ingest_ts").withColumn(
        "vc_big", F.col("vc").cast("bigint")
    )


def rolling_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Running level sum per sensor; ts is kept from the sensor's first reading."""
    r = rolling(_sensor_rows(spark, tables), "sensor_id", ARRIVAL, [Agg("first", "ts", "_ts"), Agg("sum", "vc_big", "vc_sum")])
    return r.select("reading_id", "sensor_id", F.col("_ts").alias("ts"), "vc_sum")


def rolling_min(spark: SparkSession, tables: str) -> DataFrame:
    """Running minimum level per sensor; ts from the sensor's first reading."""
    r = rolling(_sensor_rows(spark, tables), "sensor_id", ARRIVAL, [Agg("first", "ts", "_ts"), Agg("min", "vc", "vc_min")])
    return r.select("reading_id", "sensor_id", F.col("_ts").alias("ts"), "vc_min")


def rolling_max(spark: SparkSession, tables: str) -> DataFrame:
    """Running maximum level per sensor; ts from the sensor's first reading."""
    r = rolling(_sensor_rows(spark, tables), "sensor_id", ARRIVAL, [Agg("first", "ts", "_ts"), Agg("max", "vc", "vc_max")])
    return r.select("reading_id", "sensor_id", F.col("_ts").alias("ts"), "vc_max")


def _by(spark: SparkSession, tables: str, highest: bool) -> DataFrame:
    r = arg_extreme(_sensor_rows(spark, tables), "sensor_id", ARRIVAL, "vc", ["reading_id", "ts", "vc"], highest)
    return r.select(
        "reading_id",
        "sensor_id",
        F.col("_by.reading_id").alias("by_reading_id"),
        F.col("_by.ts").alias("ts"),
        F.col("_by.vc").alias("vc"),
    )


def rolling_min_by(spark: SparkSession, tables: str) -> DataFrame:
    """The whole reading with the lowest level so far; the earliest arrival wins ties."""
    return _by(spark, tables, highest=False)


def rolling_max_by(spark: SparkSession, tables: str) -> DataFrame:
    """The whole reading with the highest level so far; the earliest arrival wins ties."""
    return _by(spark, tables, highest=True)


def rolling_reduce(spark: SparkSession, tables: str) -> DataFrame:
    """Pairwise reduce: the latest row's ts with the running level sum."""
    r = rolling(_sensor_rows(spark, tables), "sensor_id", ARRIVAL, [Agg("sum", "vc_big", "vc_sum")])
    return r.select("reading_id", "sensor_id", "ts", "vc_sum")


def running_sum_state(spark: SparkSession, tables: str) -> DataFrame:
    """Running total of the level per sensor, as reduced state."""
    r = rolling(_sensor_rows(spark, tables), "sensor_id", ARRIVAL, [Agg("sum", "vc_big", "vc_sum")])
    return r.select("reading_id", "sensor_id", "vc_sum")


def running_average(spark: SparkSession, tables: str) -> DataFrame:
    """Running mean of the level per sensor from a (sum, count) state."""
    r = rolling(
        _sensor_rows(spark, tables), "sensor_id", ARRIVAL, [Agg("sum", "vc_big", "_s"), Agg("count", "vc_big", "_n")]
    )
    return r.select("reading_id", "sensor_id", (F.col("_s").cast("double") / F.col("_n")).alias("vc_avg"))


def running_top3(spark: SparkSession, tables: str) -> DataFrame:
    """The three highest levels per sensor so far, highest first, duplicates kept."""
    r = running_top_k(_sensor_rows(spark, tables), "sensor_id", ARRIVAL, "vc", k=3)
    return r.select("reading_id", "sensor_id", F.col("_top").alias("top3"))


def running_histogram_levels(spark: SparkSession, tables: str) -> DataFrame:
    """The sensor's histogram of levels so far, as a map from level to count."""
    r = running_histogram(_sensor_rows(spark, tables), "sensor_id", ARRIVAL, "vc")
    return r.select("reading_id", "sensor_id", F.col("_hist").alias("histogram"))


def flow_rolling_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Running total flow per meter in arrival order ``(ingest_ts, flow_id)``."""
    f = flow_readings(spark, tables).where(F.col("sensor_id").isNotNull() & F.col("flow").isNotNull())
    f = f.select("flow_id", "sensor_id", "ingest_ts", F.col("flow").cast("bigint").alias("_f"))
    r = rolling(f, "sensor_id", ["ingest_ts", "flow_id"], [Agg("sum", "_f", "flow_sum")])
    return r.select("flow_id", "sensor_id", "flow_sum")
