"""Rolling aggregates: one updated result per input row, per key, in arrival order.

Associative aggregates (sum, min, max, first, arg-min, arg-max) run on the ordered scan
of :mod:`tidewater.operators.scan`. Running top-k and running histograms cut a key's rows into
spans of arrival time, so a hot key is worked on by many tasks, each starting from what the key's
earlier spans left.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scan import BUCKET, KEYED_SPAN, Agg, running, time_bucket
from tidewater.operators.udfs import ship_by_value

ship_by_value(__name__)

#: Seconds of a key's history that one task turns into histograms.
HISTOGRAM_SPAN = 86_400
#: Counts held at once while histograms are written out.
HISTOGRAM_CELLS = 1 << 20


def rolling(df: DataFrame, key: str, order: Sequence[str], aggs: Sequence[Agg]) -> DataFrame:
    """Inclusive running aggregates per ``key`` in ``order``."""
    return running(df, order, aggs, keys=[key], inclusive=True)


def arg_extreme(df: DataFrame, key: str, order: Sequence[str], value: str, fields: Sequence[str], highest: bool):
    """The earliest row holding the running minimum (or maximum) of ``value`` per key.

    Adds a struct column ``_by`` with ``value`` and ``fields`` of the chosen row. Ties on
    ``value`` go to the row that came first in ``order``.
    """
    tie = []
    for c in order:
        t = dict(df.dtypes)[c]
        as_num = F.unix_micros(F.col(c)) if t == "timestamp" else F.col(c)
        tie.append((-as_num if highest else as_num).alias(f"_o_{c}"))
    keyed = df.withColumn("_cand", F.struct(F.col(value).alias("_v"), *tie, *[F.col(f) for f in fields]))
    return rolling(keyed, key, order, [Agg("max" if highest else "min", "_cand", "_by")]).drop("_cand")


def _largest_so_far(df: DataFrame, part: Sequence[str], order: Sequence[str], value: str, names: Sequence[str]):
    """Add the largest values of each part up to each row: the largest to the first of ``names``, and so on.

    Each place holds the largest value that has entered it. A value that enters pushes the smaller
    of itself and the one held there on to the next place.
    """
    along = Window.partitionBy(*part).orderBy(*order)
    entering = df.withColumn("_enters", F.col(value))
    for name in names:
        entering = entering.withColumn(name, F.max("_enters").over(along.rowsBetween(Window.unboundedPreceding, 0)))
        held = F.lag(name).over(along)
        pushed = F.when(held.isNotNull() & F.col("_enters").isNotNull(), F.least("_enters", held))
        entering = entering.withColumn("_enters", pushed)
    return entering.drop("_enters")


def running_top_k(df: DataFrame, key: str, order: Sequence[str], value: str, k: int = 3) -> DataFrame:
    """Add ``_top``: the ``k`` largest ``value`` of the key so far, descending, duplicates kept.

    ``order`` starts with a timestamp. The state of a key is ``k`` values, both within an hour of
    arrival and from one hour to the next.
    """
    part = [key, BUCKET]
    here, past = [f"_here_{i}" for i in range(k)], [f"_past_{i}" for i in range(k)]
    rows = _largest_so_far(df.withColumn(BUCKET, time_bucket(order[0], KEYED_SPAN)), part, order, value, here)
    hours = rows.groupBy(*part).agg(F.array(*(F.max(c) for c in here)).alias("_hour_top"))
    hours = hours.select(*part, F.posexplode("_hour_top").alias("_place", "_value"))
    hours = _largest_so_far(hours, [key], [BUCKET, "_place"], "_value", past).groupBy(*part).agg(*(F.max(c).alias(c) for c in past))
    earlier = Window.partitionBy(key).orderBy(BUCKET)
    carry = hours.select(*part, *(F.lag(c).over(earlier).alias(c) for c in past))
    both = F.sort_array(F.array_compact(F.array(*here, *past)), asc=False)
    return rows.join(carry, part).withColumn("_top", F.slice(both, 1, k)).drop(BUCKET, *here, *past)


def _histograms(key: str, value: str, row_id: str):
    def histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            seen, known = levels, counts
            levels = np.union1d(seen, batch[value])
            counts = np.zeros(len(levels), np.int64)
            counts[np.searchsorted(levels, seen)] = known
            before = batch.filter(pc.is_valid(batch["_before"]))
            counts[np.searchsorted(levels, before[value])] += before["_before"].to_numpy()
            rows = batch.filter(pc.is_null(batch["_before"]))
            places = np.searchsorted(levels, rows[value])
            step = max(1, HISTOGRAM_CELLS // len(levels))
            for at in range(0, len(rows), step):
                grid = (places[at : at + step, None] == np.arange(len(levels))).cumsum(0, dtype=np.int64) + counts
                counts, held = grid[-1], grid > 0
                offsets = np.concatenate([[0], held.sum(1).cumsum()]).astype(np.int32)
                level = np.broadcast_to(levels, grid.shape)[held].astype(np.int32)
                maps = pa.MapArray.from_arrays(offsets, pa.array(level), pa.array(grid[held]))
                own = rows.slice(at, step)
                yield pa.RecordBatch.from_arrays([own[key], own[row_id], maps], [key, row_id, "_hist"])

    return histograms


def running_histogram(
    df: DataFrame, key: str, order: Sequence[str], value: str, row_id: str = "reading_id"
) -> DataFrame:
    """Per row, its ``key``, ``row_id`` and ``_hist``, the key's full ``value -> count`` map so far.

    ``order`` starts with a timestamp. A task takes a day of a key in order, starting from the key's
    counts before that day; it holds one batch of rows and a slice of maps at a time. The counts
    before each day are a running sum over a grid of the key's days by its distinct values, the
    size of the maps that the first row of each day returns anyway.
    """
    columns = list(dict.fromkeys([key, *order, value, row_id]))
    rows = df.select(*columns).withColumn(BUCKET, time_bucket(order[0], HISTOGRAM_SPAN))
    counts = rows.groupBy(key, BUCKET, value).agg(F.count(F.lit(1)).alias("_n"))
    days = counts.select(key, BUCKET).distinct()
    grid = days.join(counts.select(key, value).distinct(), key).join(counts, [key, BUCKET, value], "left")
    earlier = Window.partitionBy(key, value).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = grid.select(key, BUCKET, value, F.sum("_n").over(earlier).alias("_before")).where("_before > 0")
    both = rows.unionByName(before, allowMissingColumns=True).repartition(key, BUCKET)
    # Grouping keeps an order that begins with its keys, so each group arrives in this one.
    both = both.sortWithinPartitions(key, BUCKET, F.col("_before").asc_nulls_last(), *order)
    types = dict(df.dtypes)
    schema = f"`{key}` {types[key]}, `{row_id}` {types[row_id]}, _hist map<int, bigint>"
    return both.groupBy(key, BUCKET).applyInArrow(_histograms(key, value, row_id), schema)
