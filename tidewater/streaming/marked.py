"""Micro-batch jobs that see the exact per-row high-water mark.

Spark's watermark moves once per micro-batch, and late rows are dropped before user code
sees them. These jobs keep their own mark instead: each micro-batch is a static frame, so
the parallel ordered scan gives every row the largest event time among the rows that
arrived before it, seeded with the mark stored by earlier batches. Rows can then be
classified on time, late or dropped exactly as the batch jobs do, and dropped rows go to
a late table instead of vanishing.

The mark after batch ``n`` is stored under ``state/batch_id=n``; outputs go to
``batch_id=n`` folders with overwrite. A batch replayed after a failure recomputes the
same result from the same stored mark, so restarts neither lose nor repeat rows. Batches
must arrive in arrival order, as a log-ordered source delivers them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.joins import interval_join as interval_pairs
from tidewater.operators.lateness import DROPPED, lateness_status
from tidewater.operators.scan import max_before
from tidewater.operators.windows import assign_tumbling, window_sums
from tidewater.plans.joins import log_flows, log_levels, mark_late, merged_log
from tidewater.plans.toplevels import ranked_levels, timed_lines, windowed_level_counts
from tidewater.sources.inbox import parse_sensor_lines, quarantined_lines
from tidewater.streaming.jobs import batch_folder, stored_batches


def stored_mark(spark: SparkSession, state_path: str, batch_id: int):
    """The high-water mark left by batches before ``batch_id``, or None before the first."""
    try:
        marks = spark.read.parquet(state_path).where(F.col("batch_id") < batch_id)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return marks.agg(F.max("mark")).first()[0]


def start_marked(
    stream: DataFrame,
    order: Sequence[str],
    process: Callable[[DataFrame, int], None],
    state_path: str,
    checkpoint: str,
    ts: str = "ts",
    available_now: bool = False,
    every: str = "10 seconds",
    prepare: Callable[[DataFrame, int], DataFrame] | None = None,
) -> StreamingQuery:
    """Run ``process(batch_with_prev_max_ts, batch_id)`` on every micro-batch, or on what ``prepare`` makes of it."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = prepare(batch, batch_id) if prepare else batch
        seed = stored_mark(spark, state_path, batch_id)
        rows = batch.where(F.col(ts).isNotNull())
        marked = max_before(rows, ts, list(order), "_in_batch")
        marked = marked.withColumn("prev_max_ts", F.greatest(F.col("_in_batch"), F.lit(seed).cast("bigint"))).drop(
            "_in_batch"
        )
        process(marked, batch_id)
        mark = rows.agg(F.max(ts).alias("m")).first()["m"]
        new = max([v for v in (seed, mark) if v is not None], default=None)
        spark.createDataFrame([(new,)], "mark bigint").write.mode("overwrite").parquet(batch_folder(state_path, batch_id))

    trigger = {"availableNow": True} if available_now else {"processingTime": every}
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run).trigger(**trigger).start()


def start_late_aware_sums(
    readings: DataFrame,
    sums_path: str,
    late_path: str,
    state_path: str,
    checkpoint: str,
    size: int = 10,
    delay: int = 3,
    lateness: int = 5,
    available_now: bool = False,
) -> StreamingQuery:
    """Per-sensor window sums with allowed lateness; dropped rows go to the late table.

    Each batch appends its partial sums per (sensor, window); :func:`final_sums` adds
    them up, so a late row revises its window's total.
    """
    rows = readings.where(F.col("sensor_id").isNotNull() & F.col("vc").isNotNull())

    def process(marked: DataFrame, batch_id: int) -> None:
        w = assign_tumbling(marked, "ts", size)
        w = w.withColumn("status", lateness_status("prev_max_ts", F.col("window_start_s") + size, delay, lateness))
        w.persist()
        try:
            counted = w.where(F.col("status") != DROPPED)
            window_sums(counted, ["sensor_id"], "window_start_s", size).write.mode("overwrite").parquet(
                batch_folder(sums_path, batch_id)
            )
            w.where(F.col("status") == DROPPED).select("reading_id", "sensor_id", "ts", "vc", "ingest_ts").write.mode(
                "overwrite"
            ).parquet(batch_folder(late_path, batch_id))
        finally:
            w.unpersist()

    return start_marked(rows, ["ingest_ts", "reading_id"], process, state_path, checkpoint, available_now=available_now)


def final_sums(spark: SparkSession, sums_path: str) -> DataFrame:
    """The current window totals: the partial sums of all batches added up."""
    parts = spark.read.parquet(sums_path)
    return parts.groupBy("sensor_id", "window_start", "window_end").agg(
        F.sum("vc_sum").alias("vc_sum"), F.sum("cnt").alias("cnt")
    )


def start_line_top_levels(
    lines: DataFrame, out_path: str, quarantine_path: str, state_path: str, checkpoint: str, n: int = 2, available_now: bool = False
) -> StreamingQuery:
    """The ``n`` most frequent levels of each sliding window, from inbox lines to ranked rows.

    A window is written once, by the batch that carries the mark past its end and the delay. Until
    then its counts lie under ``state_path``, added up from all batches; `open_top_levels` ranks the
    windows that are still open. Lines that do not parse go to quarantine.
    """
    counts_path, size, delay = f"{state_path}/counts", 10, 3

    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        quarantined_lines(parse_sensor_lines(batch)).write.mode("overwrite").parquet(batch_folder(quarantine_path, batch_id))
        return timed_lines(batch)

    def process(marked: DataFrame, batch_id: int) -> None:
        spark = marked.sparkSession
        own = windowed_level_counts(marked, size=size, delay=delay)
        own.write.mode("overwrite").parquet(batch_folder(counts_path, batch_id))
        before = stored_mark(spark, f"{state_path}/marks", batch_id)
        now = marked.agg(F.max(F.greatest("ts", "prev_max_ts"))).first()[0]
        closed = _open_counts(spark, counts_path, batch_id, before, size + delay).where(F.col("window_start_s") + size + delay <= F.lit(now))
        ranked_levels(closed, size, n).write.mode("overwrite").parquet(batch_folder(out_path, batch_id))

    order = ["arrived_at", "file_name", "line_no"]
    return start_marked(lines, order, process, f"{state_path}/marks", checkpoint, available_now=available_now, prepare=prepare)


def _open_counts(spark: SparkSession, counts_path: str, batch_id: int, mark: int | None, closes_after: int) -> DataFrame:
    """Counts of all batches up to ``batch_id`` for the windows that ``mark`` has not closed."""
    counts = stored_batches(spark, counts_path, batch_id + 1)
    if mark is not None:
        counts = counts.where(F.col("window_start_s") > mark - closes_after)
    return counts.groupBy("window_start_s", "vc").agg(F.sum("cnt").alias("cnt"))


def open_top_levels(spark: SparkSession, state_path: str, n: int = 2) -> DataFrame:
    """The ranks so far of the windows that `start_line_top_levels` has not written yet."""
    last = 2**62
    return ranked_levels(_open_counts(spark, f"{state_path}/counts", last, stored_mark(spark, f"{state_path}/marks", last), 13), n=n)


def start_late_data_output(
    readings: DataFrame,
    out_path: str,
    late_path: str,
    state_path: str,
    checkpoint: str,
    size: int = 10,
    delay: int = 3,
    lateness: int = 5,
    available_now: bool = False,
) -> StreamingQuery:
    """Classify each arriving reading as on_time, late or dropped; dropped rows also go to the late output."""
    rows = readings.where(F.col("sensor_id").isNotNull())

    def process(marked: DataFrame, batch_id: int) -> None:
        w = assign_tumbling(marked, "ts", size)
        status = lateness_status("prev_max_ts", F.col("window_start_s") + size, delay, lateness)
        out = w.select(
            "reading_id", "sensor_id", "ts", F.timestamp_seconds("window_start_s").alias("window_start"), status.alias("status")
        )
        out.persist()
        try:
            out.write.mode("overwrite").parquet(batch_folder(out_path, batch_id))
            out.where(F.col("status") == DROPPED).write.mode("overwrite").parquet(batch_folder(late_path, batch_id))
        finally:
            out.unpersist()

    return start_marked(rows, ["ingest_ts", "reading_id"], process, state_path, checkpoint, available_now=available_now)


def start_interval_join_late(
    levels: DataFrame,
    flows: DataFrame,
    out_path: str,
    late_levels_path: str,
    late_flows_path: str,
    state_path: str,
    checkpoint: str,
    bound: int = 2,
    delay: int = 3,
    available_now: bool = False,
) -> StreamingQuery:
    """Pair level and flow readings within ``bound`` seconds; rows too late go to their side's output.

    On-time rows are stored under ``state_path``. A batch reads back those near its own rows in event
    time, so that a pair is written by the batch that brings its second row.
    """
    rows_path, marks_path = f"{state_path}/rows", f"{state_path}/marks"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def write(rows: DataFrame, path: str) -> None:
            rows.write.mode("overwrite").parquet(batch_folder(path, batch_id))

        marks = stored_batches(spark, marks_path, batch_id)
        level_mark, flow_mark = marks.agg(F.max("level_mark"), F.max("flow_mark")).first() if marks else (None, None)
        marked = mark_late(batch, delay, level_mark, flow_mark).persist()
        try:
            write(log_levels(marked.where("_late")).drop("_late"), late_levels_path)
            write(log_flows(marked.where("_late")).drop("_late"), late_flows_path)
            fresh = marked.where("NOT _late").drop("_late", "ingest_ts")
            write(fresh, rows_path)
            near = fresh.withColumn("_new", F.lit(True))
            first, last = fresh.agg(F.min("ts"), F.max("ts")).first()
            earlier = stored_batches(spark, rows_path, batch_id) if first is not None else None
            if earlier is not None:
                earlier = earlier.where(F.col("ts").between(first - bound, last + bound)).drop("batch_id")
                near = near.unionByName(earlier.withColumn("_new", F.lit(False)))
            left = log_levels(near).withColumnRenamed("_new", "_new_level")
            right = log_flows(near).withColumnRenamed("_new", "_new_flow")
            pairs = interval_pairs(left, right, "sensor_id", "ts", "flow_ts", -bound, bound).where("_new_level OR _new_flow")
            write(pairs.select("reading_id", "flow_id", left["sensor_id"], "ts", "flow_ts", "vc", "flow"), out_path)
            largest = [F.max(F.when(F.col("_side") == side, F.col("ts"))).alias(name) for side, name in enumerate(["level_mark", "flow_mark"])]
            write(marked.agg(*largest), marks_path)
        finally:
            marked.unpersist()

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    writer = merged_log(levels, flows).writeStream.option("checkpointLocation", checkpoint)
    return writer.foreachBatch(run).trigger(**trigger).start()
