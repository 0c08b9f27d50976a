"""Stateless projections, filters and routing; one expression serves batch and streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_alerts(df: DataFrame, condition: Column, alert_columns: Sequence[str]) -> dict[str, DataFrame]:
    """The input unchanged as ``main`` plus an ``alert`` output of the rows meeting ``condition``.

    A null condition raises no alert.
    """
    return {"main": df, "alert": df.where(F.coalesce(condition, F.lit(False))).select(*alert_columns)}


def keep_key(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; null never matches."""
    return df.where(F.col(column) == F.lit(value))


def conditional_values(df: DataFrame, key: str, emit: dict[str, Sequence[str]], id_col: str) -> DataFrame:
    """Zero or more text values per row, chosen by the row's ``key``.

    ``emit`` maps a key value to the columns it emits, in order; other keys emit nothing.
    Values are plain decimal text and a null number gives a null value.
    """
    choice = None
    for k, cols in emit.items():
        arr = F.array(*[F.col(c).cast("string") for c in cols])
        choice = F.when(F.col(key) == k, arr) if choice is None else choice.when(F.col(key) == k, arr)
    choice = choice.otherwise(F.array().cast("array<string>"))
    return df.select(id_col, F.posexplode(choice).alias("pos", "value")).withColumn("pos", F.col("pos").cast("int"))


def parity_branches(df: DataFrame, value: str, columns: Sequence[str]) -> dict[str, DataFrame]:
    """Two independent filters: even and odd ``value``; negative odd values are odd."""
    parity = F.pmod(F.col(value), F.lit(2))
    return {
        "even": df.where(parity == 0).select(*columns),
        "odd": df.where(parity == 1).select(*columns),
    }


def route(df: DataFrame, key: str, targets: Sequence[str], default: str = "main") -> DataFrame:
    """Add ``route``: the first target the row's ``key`` equals, else ``default``."""
    expr = None
    for t in targets:
        expr = F.when(F.col(key) == t, F.lit(t)) if expr is None else expr.when(F.col(key) == t, F.lit(t))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn("route", expr)


def split_routes(routed: DataFrame, routes: Sequence[str]) -> dict[str, DataFrame]:
    """One frame per route of a routed frame."""
    return {r: routed.where(F.col("route") == r) for r in routes}


def labelled(outputs: dict[str, DataFrame], columns: Sequence[str], label: str = "label") -> DataFrame:
    """The named outputs of one job as one table with a ``label`` column."""
    frames = [df.select(F.lit(name).alias(label), *columns) for name, df in outputs.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Merge frames of one schema, keeping every row including repeats."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
