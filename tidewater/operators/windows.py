"""Window assigners and window aggregates.

Event-time windows over whole seconds are computed arithmetically on the ``bigint``
seconds column, which is exact, epoch-aligned and half-open ``[start, start + size)``.
Arrival-time windows use Spark's ``window`` and ``session_window`` on a timestamp column.
Groups by key and time are nearly as many as the rows, so the rows are dealt by key and hour, before
they are copied to their windows, and a task groups a bounded share of them.
Count windows number a key's rows in arrival order with the ordered scan, so a hot key
never sits in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scan import KEYED_SPAN, Agg, running, scanned_bytes, time_bucket
from tidewater.session import conf_int

#: Stored bytes of rows that one task groups by key and time, if each row is in one group.
GROUPED_BYTES = 4 << 20

HOUR = "_hour_s"


def tumbling_start(ts: Column | str, size: int) -> Column:
    """Start, in seconds, of the ``size``-second tumbling window holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts - F.pmod(ts, F.lit(size))


def assign_tumbling(df: DataFrame, ts: str, size: int, start: str = "window_start_s") -> DataFrame:
    """Add the start second of the tumbling event-time window of each row."""
    return df.withColumn(start, tumbling_start(ts, size))


def assign_sliding(df: DataFrame, ts: str, size: int, slide: int, start: str = "window_start_s") -> DataFrame:
    """One row per (row, sliding window holding it): windows ``[k * slide, k * slide + size)``."""
    last = tumbling_start(ts, slide)
    first = last - F.lit(((size + slide - 1) // slide - 1) * slide)
    out = df.withColumn(start, F.explode(F.sequence(first, last, F.lit(slide).cast("bigint"))))
    return out.where(F.col(start) + F.lit(size) > F.col(ts))


def window_bounds(start_s: str, size: int) -> list[Column]:
    """``window_start`` and ``window_end`` timestamps from a start in seconds."""
    return [
        F.timestamp_seconds(F.col(start_s)).alias("window_start"),
        F.timestamp_seconds(F.col(start_s) + F.lit(size)).alias("window_end"),
    ]


def deal_hours(df: DataFrame, keys: Sequence[str], first: Column, last: Column | None = None, groups: int = 1) -> DataFrame:
    """``df`` with the rows of a key and hour in one task, and more tasks the larger it is.

    ``first`` is a row's time in seconds. With ``last``, a row is copied to each hour from the one to the
    other. ``HOUR`` holds the hour's first second: grouping by ``keys``, ``HOUR`` and anything
    finer moves no rows again. ``groups`` says how many groups a row falls in.
    """
    spark, size = df.sparkSession, scanned_bytes(df)
    if size is None:
        tasks = conf_int(spark, "spark.sql.shuffle.partitions", 200)
    else:
        tasks = max(spark.sparkContext.defaultParallelism, -(-size * groups // GROUPED_BYTES))
    hour = tumbling_start(first, KEYED_SPAN)
    if last is not None:
        hour = F.explode(F.sequence(hour, tumbling_start(last, KEYED_SPAN), F.lit(KEYED_SPAN).cast("bigint")))
    return df.withColumn(HOUR, hour).repartition(tasks, *keys, HOUR)


def dealt_window_sums(
    df: DataFrame, keys: Sequence[str], ts: Column, size: int, slide: int | None = None, value: str = "vc"
) -> DataFrame:
    """Count and bigint sum of ``value`` per key and window ``[k * slide, k * slide + size)`` of a stored table.

    ``ts`` is the time in whole seconds. Without ``slide`` the windows do not overlap.
    """
    slide = slide or size
    rows = df.select(*keys, value, ts.alias("_ts"))
    last = tumbling_start("_ts", slide)
    per_row = -(-size // slide)
    dealt = deal_hours(rows, keys, last - F.lit((per_row - 1) * slide), last if per_row > 1 else None, per_row)
    windows = assign_sliding(dealt, "_ts", size, slide, "_start")
    # A window belongs to the hour in which it starts.
    windows = windows.where(tumbling_start("_start", KEYED_SPAN) == F.col(HOUR))
    return window_sums(windows, [*keys, HOUR], "_start", size, value).drop(HOUR)


def window_sums(
    df: DataFrame, keys: Sequence[str], start_s: str, size: int, value: str = "vc", sum_name: str = "vc_sum"
) -> DataFrame:
    """Count and summed ``value`` per key and window; sums widen to ``bigint``."""
    agg = df.groupBy(*keys, start_s).agg(
        F.sum(F.col(value).cast("bigint")).alias(sum_name), F.count(F.lit(1)).alias("cnt")
    )
    return agg.select(*keys, *window_bounds(start_s, size), sum_name, "cnt")


def time_window(df: DataFrame, time_col: str, size: str, slide: str | None = None, offset: str | None = None):
    """Spark's ``window`` on a timestamp column, as ``window_start`` and ``window_end``."""
    if offset is not None:
        w = F.window(time_col, size, slide or size, offset)
    elif slide is not None:
        w = F.window(time_col, size, slide)
    else:
        w = F.window(time_col, size)
    return df.withColumn("_window", w)


def time_window_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size: str,
    slide: str | None = None,
    offset: str | None = None,
    value: str = "vc",
) -> DataFrame:
    """Count and bigint sum of ``value`` per key and arrival-time window."""
    w = time_window(df, time_col, size, slide, offset)
    agg = w.groupBy(*keys, "_window").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(F.col(value).cast("bigint")).alias("vc_sum")
    )
    return agg.select(
        *keys,
        F.col("_window.start").alias("window_start"),
        F.col("_window.end").alias("window_end"),
        "cnt",
        "vc_sum",
    )


def gap_sessions(
    df: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int, value: str = "vc"
) -> DataFrame:
    """Sessions of activity per key that end after ``gap_seconds`` of silence.

    Rows exactly one gap apart stay in one session. Built on ``session_window``, which
    Spark evaluates per key with a sort, merging sessions incrementally.
    """
    sw = F.session_window(F.col(time_col), f"{gap_seconds} seconds")
    agg = df.groupBy(*keys, sw.alias("_session")).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(F.col(value).cast("bigint")).alias("vc_sum")
    )
    return agg.select(
        *keys,
        F.col("_session.start").alias("session_start"),
        F.col("_session.end").alias("session_end"),
        "cnt",
        "vc_sum",
    )


def cover_sessions(
    df: DataFrame, keys: Sequence[str], start: str, end: str, order_extra: Sequence[str] = (), value: str = "vc"
) -> DataFrame:
    """Merge per-key intervals ``[start, end)`` that overlap or touch into sessions.

    A row opens a new session when its start lies after the largest end of all earlier rows
    of the key (in start order), a running maximum from the ordered scan. Sessions are summed
    up within each hour of a key first. Only the first and last piece of an hour can belong to
    a longer session, so at most two rows an hour are put in order over a key's whole history.
    """
    order = [start, *order_extra]
    scanned = running(df, order, [Agg("max", end, "_reach")], keys=keys, inclusive=False)
    opens = F.when(F.col("_reach").isNull() | (F.col(start) > F.col("_reach")), 1).otherwise(0)
    hour = [*keys, "_hour"]
    so_far = Window.partitionBy(*hour).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    pieces = scanned.select("*", time_bucket(start, KEYED_SPAN).alias("_hour"), opens.alias("_opens"))
    pieces = pieces.withColumn("_piece", F.sum("_opens").over(so_far)).groupBy(*hour, "_piece").agg(
        F.min(start).alias("session_start"),
        F.max(end).alias("session_end"),
        F.count(F.lit(1)).alias("cnt"),
        F.sum(F.col(value).cast("bigint")).alias("vc_sum"),
    )
    inner = (F.col("_piece") > 0) & (F.col("_piece") < F.max("_piece").over(Window.partitionBy(*hour)))
    pieces = pieces.withColumn("_alone", F.when(inner, F.struct("_hour", "_piece")))
    along = Window.partitionBy(*keys, "_alone").orderBy("_hour", "_piece").rowsBetween(Window.unboundedPreceding, 0)
    pieces = pieces.withColumn("_session", F.sum(F.when(F.col("_piece") > 0, 1).otherwise(0)).over(along))
    return pieces.groupBy(*keys, "_alone", "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("cnt").alias("cnt"),
        F.sum("vc_sum").alias("vc_sum"),
    ).drop("_alone", "_session")


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "row_no") -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order``."""
    return running(df.withColumn("_one", F.lit(1)), order, [Agg("count", "_one", name)], keys=keys).drop("_one")


def count_windows_tumbling(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], size: int, value: str = "vc", id_col: str = "reading_id"
) -> DataFrame:
    """Consecutive groups of ``size`` rows per key; only full groups are emitted."""
    numbered = number_rows(df, keys, order)
    grouped = numbered.withColumn("window_no", F.floor((F.col("row_no") - 1) / size).cast("bigint"))
    agg = grouped.groupBy(*keys, "window_no").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.col(id_col), F.col("row_no")).alias("last_reading_id"),
        F.sort_array(F.collect_list(F.struct("row_no", value))).alias("_rows"),
        F.sum(F.col(value).cast("bigint")).alias("vc_sum"),
    )
    return agg.where(F.col("_n") == size).select(
        *keys, "window_no", "last_reading_id", F.col(f"_rows.{value}").alias("vcs"), "vc_sum"
    )


def count_windows_sliding(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    size: int,
    slide: int,
    value: str = "vc",
    id_col: str = "reading_id",
) -> DataFrame:
    """At every ``slide``-th row of a key, the last ``size`` rows or fewer, in order."""
    numbered = number_rows(df, keys, order)
    # Each row belongs to the firings at the multiples of ``slide`` in [row_no, row_no + size).
    member = numbered.withColumn(
        "fire_no",
        F.explode(
            F.sequence(
                F.ceil(F.col("row_no") / slide) * slide,
                F.floor((F.col("row_no") + size - 1) / slide) * slide,
                F.lit(slide).cast("bigint"),
            )
        ),
    )
    member = member.where(F.col("fire_no") >= F.col("row_no"))
    agg = member.groupBy(*keys, "fire_no").agg(
        F.max("row_no").alias("_last"),
        F.max_by(F.col(id_col), F.col("row_no")).alias("last_reading_id"),
        F.sort_array(F.collect_list(F.struct("row_no", value))).alias("_rows"),
        F.sum(F.col(value).cast("bigint")).alias("vc_sum"),
    )
    # A firing happens only once its last row has arrived.
    return agg.where(F.col("_last") == F.col("fire_no")).select(
        *keys,
        F.col("fire_no").cast("bigint").alias("row_no"),
        "last_reading_id",
        F.col(f"_rows.{value}").alias("vcs"),
        "vc_sum",
    )


def window_rank(df: DataFrame, window_cols: Sequence[str], order: Sequence[Column], n: int, name: str = "rnk"):
    """Rank rows within each window and keep ranks ``1..n`` (planned as a group limit)."""
    w = Window.partitionBy(*window_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
