"""One clean history of level readings from gateways, inbox files and the message log."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import trim_controls
from tidewater.plans.ingest import log_readings_outputs, sensor_line_outputs
from tidewater.session import stored_table
from tidewater.sources.tables import readings

#: From here on an event time is in milliseconds: in seconds it would lie beyond the year 5000.
FIRST_MILLISECONDS = 10**11

READING = ["sensor_id", "ts", "vc"]


def repaired_sensor(sensor: Column) -> Column:
    """A sensor name without byte-order marks and outer blanks, with plain hyphens, in lower case."""
    bare = trim_controls(F.replace(sensor, F.lit("﻿"), F.lit("")))
    return F.translate(bare, "_‐" + ascii_uppercase, "--" + ascii_lowercase)


def repaired_seconds(ts: Column) -> Column:
    """An event time in seconds, also where it was sent in milliseconds."""
    return F.when(ts >= FIRST_MILLISECONDS, F.floor(ts / F.lit(1000).cast("decimal(4,0)")).cast("bigint")).otherwise(ts)


def reading_history_outputs(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    """The repaired ``history``, and the quarantined inputs of each route under its name."""
    delivered = readings(spark, tables)
    whole = F.col("sensor_id").isNotNull() & F.col("ts").isNotNull() & F.col("vc").isNotNull()
    files, log = sensor_line_outputs(spark, tables), log_readings_outputs(spark, tables)
    routes = {"gateway": delivered.where(whole), "files": files["readings"], "log": log["readings"]}
    repaired = [repaired_sensor(F.col("sensor_id")).alias("sensor_id"), repaired_seconds(F.col("ts")).alias("ts"), "vc"]
    merged = reduce(DataFrame.unionByName, (rows.select(*repaired, F.lit(r).alias("route")) for r, rows in routes.items()))
    history = merged.groupBy(*READING).agg(*(F.count_if(F.col("route") == r).alias(f"from_{r}") for r in routes))
    return {"history": history, "gateway": delivered.where(~whole), "files": files["quarantine"], "log": log["quarantine"]}


def reading_history(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Distinct repaired readings with how often each route delivered them, stored as a table.

    The table is written to ``path``, or to a new folder in the session's shared storage.
    """
    return stored_table(reading_history_outputs(spark, tables)["history"], "reading_history", path)
