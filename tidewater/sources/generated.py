"""Sources that Spark generates: literal rows, numbered rows and a rate-limited stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def from_rows(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType | str) -> DataFrame:
    """A bounded frame of literal rows with ``seq``, each row's position in the list.

    ``seq`` makes arrival order explicit, so order-dependent operators give the same
    answer however Spark partitions the rows.
    """
    numbered = [(*row, i) for i, row in enumerate(rows)]
    base = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    full = T.StructType([*base.fields, T.StructField("seq", T.LongType(), False)])
    return spark.createDataFrame(numbered, full)


def numbered(spark: SparkSession, count: int, prefix: str = "Number") -> DataFrame:
    """``count`` generated rows ``prefix0, prefix1, ...`` with their index, computed in parallel."""
    return spark.range(count).select(F.col("id").alias("index"), F.concat(F.lit(prefix), F.col("id")).alias("value"))


def rate_stream(spark: SparkSession, rows_per_second: int, prefix: str = "Number") -> DataFrame:
    """An endless stream of generated rows at ``rows_per_second``, numbered from 0."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.select(
        F.col("value").alias("index"), F.concat(F.lit(prefix), F.col("value")).alias("value"), "timestamp"
    )
