"""Event time, watermarks and late data over a log that records arrival order.

A per-row watermark generator publishes, after every row, the largest event time seen
so far minus a delay. A row therefore sees the mark left by all rows that arrived before
it. :func:`high_water` reproduces that mark for every row with the ordered scan, across
all keys and in parallel; the rest of the module classifies rows against it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import max_before

ON_TIME, LATE, DROPPED = "on_time", "late", "dropped"


def event_time(ts_seconds: Column | str) -> Column:
    """The instant ``ts`` seconds after the epoch, as a timestamp."""
    ts = F.col(ts_seconds) if isinstance(ts_seconds, str) else ts_seconds
    return F.timestamp_seconds(ts)


def high_water(
    df: DataFrame, ts: str, order: Sequence[str], name: str = "prev_max_ts", buckets: int | None = None
) -> DataFrame:
    """Add ``name``: the largest ``ts`` among rows that arrived before each row."""
    return max_before(df, ts, order, name, buckets)


def watermark_ms(prev_max: Column | str, delay_seconds: int) -> Column:
    """Watermark a bounded-disorder generator publishes: ``max ts`` in ms minus delay minus 1 ms."""
    m = F.col(prev_max) if isinstance(prev_max, str) else prev_max
    return m * 1000 - (delay_seconds * 1000 + 1)


def lateness_status(prev_max: Column | str, window_end_s: Column, delay: int, lateness: int) -> Column:
    """``on_time``, ``late`` or ``dropped`` for a row of the window ending at ``window_end_s``.

    A window fires when the high-water mark reaches ``end + delay`` and is discarded once it
    reaches ``end + delay + lateness``; a row with no earlier arrivals is on time.
    """
    m = F.col(prev_max) if isinstance(prev_max, str) else prev_max
    return (
        F.when(m.isNull(), F.lit(ON_TIME))
        .when(m >= window_end_s + F.lit(delay + lateness), F.lit(DROPPED))
        .when(m >= window_end_s + F.lit(delay), F.lit(LATE))
        .otherwise(F.lit(ON_TIME))
    )


def counts_in_window(prev_max: Column | str, window_end_s: Column, delay: int) -> Column:
    """True when a row still counts in the window: no earlier arrival has passed ``end + delay``."""
    m = F.col(prev_max) if isinstance(prev_max, str) else prev_max
    return m.isNull() | (m < window_end_s + F.lit(delay))


def order_breaks(df: DataFrame, ts: str, order: Sequence[str]) -> DataFrame:
    """Rows whose ``ts`` is below the largest earlier ``ts``, with how far behind they are."""
    marked = high_water(df, ts, order, "prev_max_ts")
    return marked.where(F.col(ts) < F.col("prev_max_ts")).withColumn(
        "behind_s", F.col("prev_max_ts") - F.col(ts)
    )
