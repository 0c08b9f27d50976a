"""Stream joins re-expressed over tables: full history, window, interval and as-of joins.

All are inner equi-joins on a key. Time-bounded joins add a time bucket to the join key
so that a hot key is spread over many tasks and the range test is a residual filter on
small candidate sets instead of a per-key cartesian product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import Agg, running
from tidewater.operators.windows import tumbling_start


def window_join(left: DataFrame, right: DataFrame, lkey: str, rkey: str, lts: str, rts: str, size: int) -> DataFrame:
    """Pairs with equal keys whose times fall in the same ``size``-second tumbling window.

    The window start is part of the equi-join key, so a hot key is split by window and
    each pair is found once. Adds ``window_start_s``.
    """
    l2 = left.withColumn("window_start_s", tumbling_start(lts, size))
    r2 = right.withColumn("_rw", tumbling_start(rts, size))
    return l2.join(r2, (l2[lkey] == r2[rkey]) & (l2["window_start_s"] == r2["_rw"]), "inner").drop("_rw")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    lts: str,
    rts: str,
    lower: int,
    upper: int,
    bucket_s: int | None = None,
) -> DataFrame:
    """Pairs with equal key and ``lts + lower <= rts <= lts + upper`` (seconds, inclusive).

    Each right row sits in one ``bucket_s`` bucket of its time; each left row is copied to
    the few buckets its range touches. The join is then an equi-join on (key, bucket), so
    every pair is found exactly once and a hot key is split by time. The bucket defaults to
    the width of the range, so a left row meets at most about twice the right rows it pairs
    with, however dense a key's rows are, and is copied to at most three buckets.
    """
    if bucket_s is None:
        bucket_s = max(1, upper - lower)
    r2 = right.withColumn("_jb", F.floor(F.col(rts) / bucket_s).cast("bigint"))
    lo = F.floor((F.col(lts) + lower) / bucket_s).cast("bigint")
    hi = F.floor((F.col(lts) + upper) / bucket_s).cast("bigint")
    l2 = left.withColumn("_jb", F.explode(F.sequence(lo, hi)))
    cond = (
        (l2[key] == r2[key])
        & (l2["_jb"] == r2["_jb"])
        & (r2[rts] >= l2[lts] + lower)
        & (r2[rts] <= l2[lts] + upper)
    )
    return l2.join(r2, cond, "inner").drop(l2["_jb"]).drop(r2["_jb"])


def as_of_latest(
    events: DataFrame,
    event_time: str,
    event_id: str,
    updates: DataFrame,
    update_time: str,
    update_id: str,
    value: str,
    name: str = "as_of_value",
) -> DataFrame:
    """Attach to each event the ``value`` of the latest update at or before its time.

    Events and updates are merged into one time-ordered log (updates first at equal
    times; among updates at one time the larger ``update_id`` is the later one) and a
    running maximum of the update's ``(time, id, value)`` is scanned along it. Each scan
    bucket receives the update in force at its start through the scan's carry, so the
    current value reaches every task without a range join.
    """
    ev = events.withColumns(
        {"_at": F.col(event_time), "_kind": F.lit(1), "_id": F.col(event_id), "_rule": F.lit(None)}
    )
    rule = F.struct(F.col(update_time).alias("t"), F.col(update_id).alias("id"), F.col(value).alias("v"))
    up = updates.select(
        F.col(update_time).alias("_at"), F.lit(0).alias("_kind"), F.col(update_id).alias("_id"), rule.alias("_rule")
    )
    ev = ev.withColumn("_rule", F.lit(None).cast(up.schema["_rule"].dataType))
    log = ev.unionByName(up, allowMissingColumns=True)
    scanned = running(log, ["_at", "_kind", "_id"], [Agg("max", "_rule", "_latest")], inclusive=True)
    out = scanned.where(F.col("_kind") == 1).withColumn(name, F.col("_latest.v"))
    return out.drop("_at", "_kind", "_id", "_rule", "_latest")
