"""Watermark and late-data jobs over the readings log.

Arrival order is ``(ingest_ts, reading_id)``. For a row, ``M`` is the largest event time
``ts`` among all rows (any sensor) that arrived before it: the high-water mark a per-row
watermark generator would have published. Windows are 10-second tumbling windows of
``ts`` unless stated. Every job computes ``M`` with the parallel ordered scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.lateness import (
    DROPPED,
    LATE,
    ON_TIME,
    counts_in_window,
    high_water,
    lateness_status,
    order_breaks,
    watermark_ms,
)
from tidewater.operators.scan import Agg, running
from tidewater.operators.windows import assign_tumbling, window_bounds, window_sums
from tidewater.sources.tables import readings

ARRIVAL = ["ingest_ts", "reading_id"]
SIZE, DELAY, LATENESS = 10, 3, 5


def _clean(spark: SparkSession, tables: str, *required: str) -> DataFrame:
    r = readings(spark, tables)
    for c in required:
        r = r.where(F.col(c).isNotNull())
    return r


def classify_lateness(df: DataFrame, size: int = SIZE, delay: int = DELAY, lateness: int = LATENESS) -> DataFrame:
    """Add ``prev_max_ts``, ``window_start_s`` and ``status`` (on_time, late, dropped)."""
    marked = high_water(df, "ts", ARRIVAL, "prev_max_ts")
    windowed = assign_tumbling(marked, "ts", size)
    end = F.col("window_start_s") + F.lit(size)
    return windowed.withColumn("status", lateness_status("prev_max_ts", end, delay, lateness))


def late_data_outputs(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    """Every reading with its status, and the dropped rows as the late side output."""
    r = _clean(spark, tables, "sensor_id", "ts").select("reading_id", "sensor_id", "ts", "vc", "ingest_ts")
    classified = classify_lateness(r)
    main = classified.select(
        "reading_id", "sensor_id", "ts", F.timestamp_seconds("window_start_s").alias("window_start"), "status"
    )
    return {"main": main, "late": main.where(F.col("status") == DROPPED)}


def late_data_output(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading classified as on_time, late or dropped for its 10 s window."""
    return late_data_outputs(spark, tables)["main"]


def late_aware_window_outputs(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    """Final per-sensor window sums of counted rows, and the dropped rows as a late table."""
    r = _clean(spark, tables, "sensor_id", "ts", "vc").select("reading_id", "sensor_id", "ts", "vc", "ingest_ts")
    classified = classify_lateness(r)
    counted = classified.where(F.col("status") != DROPPED)
    sums = window_sums(counted, ["sensor_id"], "window_start_s", SIZE)
    late = classified.where(F.col("status") == DROPPED).select("reading_id", "sensor_id", "ts", "vc", "ingest_ts")
    return {"sums": sums, "late": late}


def late_aware_window_sums(spark: SparkSession, tables: str) -> DataFrame:
    """Per-sensor 10 s sums with a 3 s delay and 5 s of allowed lateness."""
    return late_aware_window_outputs(spark, tables)["sums"]


def bounded_watermark_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Per-sensor 10 s windows under a 3 s watermark; rows after the window fired are dropped."""
    r = _clean(spark, tables, "sensor_id", "ts", "vc").select("reading_id", "sensor_id", "ts", "vc", "ingest_ts")
    marked = assign_tumbling(high_water(r, "ts", ARRIVAL, "prev_max_ts"), "ts", SIZE)
    counted = marked.where(counts_in_window("prev_max_ts", F.col("window_start_s") + F.lit(SIZE), DELAY))
    sums = window_sums(counted, ["sensor_id"], "window_start_s", SIZE)
    return sums.select("sensor_id", "window_start", "window_end", "cnt", "vc_sum")


def computed_key_windows(spark: SparkSession, tables: str) -> DataFrame:
    """10 s windows keyed by level parity, zero delay and 5 s of lateness.

    Grouping by ``(parity, window)`` routes the rows of one parity and window to one task
    after a map-side partial aggregation, so the two-valued key never funnels all rows.
    """
    r = _clean(spark, tables, "ts", "vc").select("reading_id", "ts", "vc", "ingest_ts")
    marked = assign_tumbling(high_water(r, "ts", ARRIVAL, "prev_max_ts"), "ts", SIZE)
    keyed = marked.withColumn("parity", F.pmod(F.col("vc"), F.lit(2)).cast("int"))
    counted = keyed.where(counts_in_window("prev_max_ts", F.col("window_start_s") + F.lit(SIZE), LATENESS))
    sums = window_sums(counted, ["parity"], "window_start_s", SIZE)
    return sums.select("parity", "window_start", "window_end", "cnt", "vc_sum")


def monotonic_order_check(spark: SparkSession, tables: str) -> DataFrame:
    """Readings that break ascending event-time order, and by how many seconds."""
    r = _clean(spark, tables, "ts").select("reading_id", "sensor_id", "ts", "ingest_ts")
    return order_breaks(r, "ts", ARRIVAL).select("reading_id", "sensor_id", "ts", "prev_max_ts", "behind_s")


def lateness_per_row(spark: SparkSession, tables: str) -> DataFrame:
    """For every reading, the watermark left by earlier arrivals and whether it is behind."""
    r = _clean(spark, tables, "ts").select("reading_id", "ts", "ingest_ts")
    marked = high_water(r, "ts", ARRIVAL, "prev_max_ts")
    wm = watermark_ms("prev_max_ts", DELAY)
    return marked.select(
        "reading_id",
        "prev_max_ts",
        wm.alias("watermark_ms"),
        F.coalesce(F.col("ts") * 1000 <= wm, F.lit(False)).alias("behind"),
    )


def lateness_per_batch(spark: SparkSession, tables: str, interval_s: int = 2) -> DataFrame:
    """Per 2 s arrival interval: rows, high-water mark, published watermark and late rows.

    Intervals are aggregated first; the running maximum and the previous interval's
    watermark are scans over that small table, which is then joined back to count rows
    behind the watermark published before their interval.
    """
    r = _clean(spark, tables, "ts").select("ts", "ingest_ts")
    r = r.withColumn(
        "interval_s", F.floor(F.unix_micros("ingest_ts") / F.lit(interval_s * 1_000_000)).cast("bigint") * interval_s
    )
    per = r.groupBy("interval_s").agg(F.count(F.lit(1)).alias("rows"), F.max("ts").alias("_imax"))
    # One scan: the high-water mark of earlier intervals gives both this interval's mark
    # and the watermark published when the previous non-empty interval ended.
    prev = running(per, ["interval_s"], [Agg("max", "_imax", "_before")], inclusive=False)
    prev = prev.withColumns(
        {
            "max_ts": F.greatest("_before", "_imax"),
            "_prev_wm": watermark_ms("_before", DELAY),
        }
    ).withColumn("watermark_ms", watermark_ms("max_ts", DELAY))
    # Rows are first reduced to (interval, ts) counts, so a burst of arrivals in one
    # interval is a handful of rows by the time it meets the interval table.
    per_ts = r.groupBy("interval_s", "ts").agg(F.count(F.lit(1)).alias("_n"))
    late = (
        per_ts.join(prev.select("interval_s", "_prev_wm"), "interval_s")
        .where(F.col("ts") * 1000 <= F.col("_prev_wm"))
        .groupBy("interval_s")
        .agg(F.sum("_n").alias("late_rows"))
    )
    out = prev.join(late, "interval_s", "left")
    return out.select(
        F.timestamp_seconds("interval_s").alias("interval_start"),
        "rows",
        "max_ts",
        "watermark_ms",
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
    )


def source_progress(spark: SparkSession, tables: str, every_s: int = 300, idle_s: int = 5) -> DataFrame:
    """Per feed and 5-minute arrival checkpoint: progress, last arrival, idleness, overall progress.

    Rows are first reduced per (feed, checkpoint interval); the dense grid of feeds and
    checkpoints is bounded by the time span, not the row count.
    """
    r = _clean(spark, tables, "ts").select("feed", "ts", "ingest_ts")
    us = F.unix_micros("ingest_ts")
    # Checkpoint E = every_s * (k + 1) covers rows arriving strictly before it.
    r = r.withColumn("checkpoint_s", (F.floor(us / F.lit(every_s * 1_000_000)).cast("bigint") + 1) * every_s)
    per = r.groupBy("feed", "checkpoint_s").agg(F.max("ts").alias("_mx"), F.max("ingest_ts").alias("_last"))
    # The last checkpoint, the first at or after the latest arrival, as a scalar subquery.
    last_e = r.select((F.ceil(F.max(us) / F.lit(every_s * 1_000_000)) * every_s).cast("bigint")).scalar()
    # A feed that begins with that very arrival has no checkpoint yet.
    firsts = per.groupBy("feed").agg(F.min("checkpoint_s").alias("_first")).where(F.col("_first") <= last_e)
    step = F.lit(every_s).cast("bigint")
    grid = firsts.select("feed", F.explode(F.sequence("_first", last_e, step)).alias("checkpoint_s"))
    filled = grid.join(per, ["feed", "checkpoint_s"], "left")
    w = Window.partitionBy("feed").orderBy("checkpoint_s").rowsBetween(Window.unboundedPreceding, 0)
    cum = filled.select(
        "feed",
        "checkpoint_s",
        F.max("_mx").over(w).alias("feed_max_ts"),
        F.max("_last").over(w).alias("last_arrival"),
    )
    cum = cum.withColumn(
        "idle", F.unix_micros("last_arrival") <= (F.col("checkpoint_s") - idle_s) * 1_000_000
    )
    per_e = Window.partitionBy("checkpoint_s")
    return cum.select(
        "feed",
        F.timestamp_seconds("checkpoint_s").alias("checkpoint"),
        "feed_max_ts",
        "last_arrival",
        "idle",
        F.min(F.when(~F.col("idle"), F.col("feed_max_ts"))).over(per_e).alias("progress_ts"),
    )


def allowed_lateness_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Window firings and their revisions: emission 0 with the on-time rows, then one per late row."""
    r = _clean(spark, tables, "sensor_id", "ts", "vc").select("reading_id", "sensor_id", "ts", "vc", "ingest_ts")
    classified = classify_lateness(r).withColumn("vc", F.col("vc").cast("bigint"))
    keys = ["sensor_id", "window_start_s"]
    on_time = classified.where(F.col("status") == ON_TIME).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_cnt0"), F.sum("vc").alias("_sum0")
    )
    late = classified.where(F.col("status") == LATE).withColumn("_one", F.lit(1).cast("bigint"))
    revisions = running(
        late, ARRIVAL, [Agg("count", "_one", "_k"), Agg("sum", "vc", "_ksum")], keys=keys, inclusive=True
    )
    revisions = revisions.join(on_time, keys, "left").select(
        *keys,
        F.col("_k").cast("int").alias("emission_no"),
        (F.coalesce("_cnt0", F.lit(0)) + F.col("_k")).alias("cnt"),
        (F.coalesce("_sum0", F.lit(0)) + F.col("_ksum")).alias("vc_sum"),
    )
    firsts = on_time.select(*keys, F.lit(0).alias("emission_no"), F.col("_cnt0").alias("cnt"), F.col("_sum0").alias("vc_sum"))
    out = firsts.unionByName(revisions)
    return out.select("sensor_id", *window_bounds("window_start_s", SIZE), "emission_no", "cnt", "vc_sum")


def late_side_output(spark: SparkSession, tables: str) -> DataFrame:
    """The late side output: readings dropped from their window under the 3 s + 5 s rule."""
    return late_data_outputs(spark, tables)["late"]


def late_window_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The late table of the allowed-lateness window sums: rows no window counted."""
    return late_aware_window_outputs(spark, tables)["late"]
