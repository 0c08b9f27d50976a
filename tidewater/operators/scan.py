"""Ordered prefix scans that stay parallel under hot keys.

Many operators need, for every row, an aggregate over the rows that came before it in
arrival order: the largest event time seen so far across all sensors (a watermark), or a
running sum per sensor. A window function partitioned by the key alone would put a hot
key, or the whole table when there is no key, into one task.

The scan here works in two levels:

1. Rows are cut into buckets along the order, so a hot key spans many buckets. Where the
   order starts with a timestamp, the bucket is a span of time computed from the row alone,
   and the scan stays lazy. Other orders are range-partitioned into buckets of similar size;
   their bucket number is materialised with a reliable checkpoint so that every later use
   sees the same assignment, also after a lost executor.
2. Inside each ``(key, bucket)`` a window function computes the local running value.
   Per ``(key, bucket)`` totals form a small table whose own running value over earlier
   buckets (the carry) is joined back and combined with the local value.

All aggregates used are associative, so the result equals a single sequential pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint, conf_bytes, conf_int

BUCKET = "_scan_bucket"
_ROWS = "_scan_rows"
_KEY = "_scan_key"

#: Seconds of a time bucket. A bucket of one key holds less than one of all keys together.
KEYED_SPAN = 3600
GLOBAL_SPAN = 60

KINDS = ("sum", "count", "min", "max", "first", "last")


@dataclass(frozen=True)
class Agg:
    """One running aggregate: ``kind`` of ``column``, written to ``name``.

    ``first`` and ``last`` take the value of the earliest or latest row of the frame in
    scan order, nulls included. ``min`` and ``max`` also work on struct columns, which is
    how whole-row arg-min and arg-max are expressed.
    """

    kind: str
    column: str
    name: str

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown running aggregate {self.kind!r}")


#: Spark states a size beyond any real table where it has no estimate, as after a checkpoint.
UNKNOWN_SIZE = 1 << 53


def scanned_bytes(df: DataFrame) -> int | None:
    """Catalyst's estimate of the size of ``df``, at most that of its inputs; None if unknown."""
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    # Spark takes a join to be as large as the product of its sides, so the inputs bound the estimate.
    read = sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))
    size = min(int(str(plan.stats().sizeInBytes())), read)
    return None if size >= UNKNOWN_SIZE else size


def bucket_count(df: DataFrame, buckets: int | None = None) -> int:
    """Buckets for a scan: at least the shuffle partition count, and enough that each holds
    about one advisory partition size of the scanned columns (Catalyst's size estimate)."""
    if buckets:
        return buckets
    spark = df.sparkSession
    floor = max(2, conf_int(spark, "spark.sql.shuffle.partitions", 200))
    target = conf_bytes(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", 64 * 1024 * 1024)
    size = scanned_bytes(df)
    return floor if size is None else max(floor, -(-size // max(target, 1)))


def range_buckets(
    df: DataFrame, order: Sequence[str], keys: Sequence[str] = (), buckets: int | None = None
) -> DataFrame:
    """Range-partition on ``(keys, order)`` and add the checkpointed bucket number.

    Bucket numbers rise with ``(keys, order)``: every row of bucket ``b`` precedes every row
    of bucket ``b + 1``.
    """
    n = bucket_count(df, buckets)
    ranged = df.repartitionByRange(n, *keys, *order).withColumn(BUCKET, F.spark_partition_id())
    return checkpoint(ranged)


def time_bucket(time: str, span: int) -> Column:
    """The number of the ``span``-second stretch of time that holds the timestamp ``time``."""
    return F.floor(F.unix_seconds(F.col(time)) / span).cast("bigint")


def _local(agg: Agg, frame) -> Column:
    c = F.col(agg.column)
    fn = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max, "first": F.first, "last": F.last}
    return fn[agg.kind](c).over(frame)


def _total(agg: Agg, order_key: Column) -> Column:
    c = F.col(agg.column)
    if agg.kind == "first":
        return F.min_by(c, order_key)
    if agg.kind == "last":
        return F.max_by(c, order_key)
    return {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}[agg.kind](c)


def _carry(agg: Agg, col: str, frame) -> Column:
    c = F.col(col)
    if agg.kind in ("sum", "count"):
        return F.sum(c).over(frame)
    if agg.kind == "min":
        return F.min(c).over(frame)
    if agg.kind == "max":
        return F.max(c).over(frame)
    if agg.kind == "first":
        return F.first(c).over(frame)
    return F.last(c).over(frame)


def _combine(agg: Agg, local: Column, carry: Column, n_local: Column, n_carry: Column) -> Column:
    if agg.kind == "sum":
        return F.coalesce(local + carry, local, carry)
    if agg.kind == "count":
        return F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
    if agg.kind == "min":
        return F.least(local, carry)
    if agg.kind == "max":
        return F.greatest(local, carry)
    if agg.kind == "first":
        return F.when(F.coalesce(n_carry, F.lit(0)) > 0, carry).otherwise(local)
    return F.when(n_local > 0, local).otherwise(carry)


def running(
    df: DataFrame,
    order: Sequence[str],
    aggs: Sequence[Agg],
    keys: Sequence[str] = (),
    inclusive: bool = True,
    buckets: int | None = None,
    many_at_once: bool = False,
) -> DataFrame:
    """Add running aggregates over each key's rows in ``order``.

    With ``inclusive`` the frame is every row up to and including the current one;
    otherwise it is the rows strictly before it. ``order`` must be unique within a key.
    Without ``keys`` the scan runs across the whole frame, still in parallel. A null key
    is one key of its own.

    Buckets are spans of time where ``order`` starts with a timestamp. With ``many_at_once``,
    for tables where very many rows share one instant, or a given number of ``buckets``, they
    are ranges of similar size.
    """
    keys = list(keys)
    order = list(order)
    if buckets or many_at_once or dict(df.dtypes)[order[0]] != "timestamp":
        ranged = range_buckets(df, order, keys, buckets)
    else:
        ranged = df.withColumn(BUCKET, time_bucket(order[0], KEYED_SPAN if keys else GLOBAL_SPAN))
    # The keys travel as one struct, which is never null and compares nulls as equal, so
    # the local window, the carry and their join all use one plain equi-join key and the
    # large side is shuffled once.
    part = [_KEY, BUCKET] if keys else [BUCKET]
    if keys:
        ranged = ranged.withColumn(_KEY, F.struct(*[F.col(k) for k in keys]))
    frame = (
        Window.partitionBy(*part)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    local = ranged.withColumn(_ROWS, F.count(F.lit(1)).over(frame))
    for a in aggs:
        local = local.withColumn(f"_l_{a.name}", _local(a, frame))

    order_key = F.struct(*[F.col(c) for c in order])
    totals = ranged.groupBy(*part).agg(
        F.count(F.lit(1)).alias(_ROWS), *[_total(a, order_key).alias(f"_t_{a.name}") for a in aggs]
    )
    before = Window.partitionBy(*part[:-1]).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *part,
        F.sum(_ROWS).over(before).alias("_c_rows"),
        *[_carry(a, f"_t_{a.name}", before).alias(f"_c_{a.name}") for a in aggs],
    )
    out = local.join(carry, part, "left")
    for a in aggs:
        out = out.withColumn(
            a.name,
            _combine(a, F.col(f"_l_{a.name}"), F.col(f"_c_{a.name}"), F.col(_ROWS), F.col("_c_rows")),
        )
    helpers = [c for c in out.columns if c.startswith(("_l_", "_c_")) or c in (_ROWS, BUCKET, _KEY)]
    return out.drop(*helpers)


def max_before(
    df: DataFrame, value: str, order: Sequence[str], name: str = "prev_max", buckets: int | None = None
) -> DataFrame:
    """Add ``name``: the largest ``value`` over all rows strictly earlier in ``order``.

    This is the high-water mark a per-row watermark generator would have published when
    the row arrived; it runs across all keys without funnelling rows into one task.
    """
    return running(df, order, [Agg("max", value, name)], keys=(), inclusive=False, buckets=buckets)
