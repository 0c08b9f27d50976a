"""Level quantiles of any period from stored summaries per sensor and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.times import day_number
from tidewater.plans.series import HOUR, sound_readings
from tidewater.session import stored_table

#: Size of a sketch. Quantiles are exact up to about as many readings, then off by a quarter of a percent of them.
SKETCH_SIZE = 2000

SHARES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def hourly_summaries(rows: DataFrame) -> DataFrame:
    """Per sensor and whole hour: count, lowest and highest level, and a quantile sketch of the levels."""
    hour = F.floor(F.col("ts") / HOUR).alias("hour")
    return rows.groupBy("sensor_id", hour).agg(
        F.count("*").alias("cnt"),
        F.min("vc").alias("min_vc"),
        F.max("vc").alias("max_vc"),
        F.kll_sketch_agg_bigint(F.col("vc").cast("bigint"), SKETCH_SIZE).alias("sketch"),
    )


def merged_quantiles(summaries: DataFrame, period: Column) -> DataFrame:
    """Counts, bounds and quantiles per sensor and ``period``, which may use ``hour`` (hours since 1970).

    Summaries merge in any order, and those of several stores can be put together first.
    """
    merged = summaries.groupBy("sensor_id", period).agg(
        F.sum("cnt").alias("cnt"),
        F.min("min_vc").alias("min_vc"),
        F.max("max_vc").alias("max_vc"),
        F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"),
    )
    shares = {name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).cast("int") for name, share in SHARES.items()}
    return merged.withColumns(shares).drop("sketch")


def level_quantiles(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Quantiles per sensor and local week, from hourly summaries stored at ``path`` or in a new folder."""
    stored = stored_table(hourly_summaries(sound_readings(spark, tables)), "level_summaries", path)
    day = day_number(F.col("hour") * HOUR)
    # 1970-01-01 was a Thursday.
    return merged_quantiles(stored, F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7))).alias("week"))
