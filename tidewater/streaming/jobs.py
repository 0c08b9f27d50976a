"""Structured Streaming forms of the jobs.

Each ``start_*`` function starts a checkpointed streaming query and returns it. Sinks are
idempotent per micro-batch: a batch writes into its own ``batch_id=<n>`` folder with
overwrite, so a batch replayed after a failure replaces what it wrote before and a restart
from the checkpoint neither loses nor repeats rows. Tests drive the queries with
``availableNow`` triggers; production runs use processing-time triggers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.windows import window_rank
from tidewater.plans.ingest import record_outputs
from tidewater.plans.words import count_words
from tidewater.sinks.published import publish
from tidewater.sinks.records import value_records
from tidewater.sources.inbox import good_lines, parse_sensor_lines, quarantined_lines
from tidewater.sources.logs import RECORD_ID


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={int(batch_id)}"


def stored_batches(spark: SparkSession, path: str, before: int) -> DataFrame | None:
    """What batches before ``before`` wrote under ``path``; None if nothing is there yet."""
    try:
        return spark.read.parquet(path).where(F.col("batch_id") < before)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def not_stored(batch: DataFrame, batch_id: int, path: str, ids: list[str], offset: str) -> DataFrame:
    """The rows of ``batch``, once for each of ``ids``, that no earlier batch wrote under ``path``.

    Only stored rows with an ``offset`` that the batch spans are read, so there is no time limit
    and nothing is held in memory.
    """
    rows = batch.dropDuplicates(ids)
    low, high = batch.agg(F.min(offset), F.max(offset)).first()
    before = stored_batches(batch.sparkSession, path, batch_id) if low is not None else None
    if before is None:
        return rows
    seen = before.where(F.col(offset).between(low, high)).select(*ids)
    return rows.join(seen, ids, "left_anti").select(*batch.columns)


def _start(df: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None], trigger: dict, mode: str = "append"):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**trigger).start()


def _trigger(available_now: bool, every: str) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": every}


def start_inbox_ingest(
    lines: DataFrame, readings_path: str, quarantine_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Parse landed inbox lines; append good rows to a readings table and bad ones to quarantine."""
    parsed = parse_sensor_lines(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good_lines(batch).drop("arrived_at").write.mode("overwrite").parquet(batch_folder(readings_path, batch_id))
            quarantined_lines(batch).write.mode("overwrite").parquet(batch_folder(quarantine_path, batch_id))
        finally:
            batch.unpersist()

    return _start(parsed, checkpoint, write, _trigger(available_now, "10 seconds"))


def start_log_ingest(
    records: DataFrame, readings_path: str, quarantine_path: str, checkpoint: str, topic: str | None = None, available_now: bool = False
) -> StreamingQuery:
    """Turn the records of ``topic``, or of all topics, into typed readings and quarantined records, each record once.

    Replayed records are left out however late they come, see `not_stored`.
    """
    paths = {"readings": readings_path, "quarantine": quarantine_path}

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, rows in record_outputs(batch, topic).items():
                fresh = not_stored(rows, batch_id, paths[name], RECORD_ID, "offset")
                fresh.write.mode("overwrite").parquet(batch_folder(paths[name], batch_id))
        finally:
            batch.unpersist()

    return _start(records, checkpoint, write, _trigger(available_now, "10 seconds"))


def start_word_count(lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = False):
    """Checkpointed running word count; every batch adds the new counts of the words it holds.

    Counts live in the state store and progress in the checkpoint, so a stopped job
    resumes from its last committed batch: files taken before a stop are not read again.
    `word_totals` reads the current counts.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(table_path, batch_id))

    return _start(count_words(lines), checkpoint, write, _trigger(available_now, "10 seconds"), mode="update")


def word_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The current count of every word; counts only grow, so the largest is the latest."""
    return spark.read.parquet(table_path).groupBy("word").agg(F.max("cnt").alias("cnt"))


def level_counts_stream(readings: DataFrame, delay: str = "3 seconds") -> DataFrame:
    """Counts per (10 s window sliding by 5 s, level) under a watermark ``delay`` behind."""
    ev = readings.where(F.col("ts").isNotNull() & F.col("vc").isNotNull())
    ev = ev.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", delay)
    return ev.groupBy(F.window("event_time", "10 seconds", "5 seconds").alias("w"), "vc").agg(
        F.count(F.lit(1)).alias("cnt")
    )


def rank_windows(counts: DataFrame, n: int = 2) -> DataFrame:
    """Rank the levels of closed windows: count descending, then level ascending."""
    ranked = window_rank(counts, ["w"], [F.col("cnt").desc(), F.col("vc").asc()], n)
    return ranked.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("rnk").cast("int"),
        "vc",
        "cnt",
    )


def start_windowed_top_levels(
    readings: DataFrame, out_path: str, checkpoint: str, n: int = 2, available_now: bool = False
) -> StreamingQuery:
    """Rank each window once the watermark closes it; append mode emits a window exactly once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rank_windows(batch, n).write.mode("overwrite").parquet(batch_folder(out_path, batch_id))

    return _start(level_counts_stream(readings), checkpoint, write, _trigger(available_now, "5 seconds"))


def start_relay(
    records: DataFrame,
    source_topic: str,
    target_topic: str,
    out_path: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Relay each distinct record of ``source_topic`` once, however late or often it is read.

    A batch leaves out the records that earlier batches relayed, see `not_stored`.
    """
    if source_topic == target_topic:
        raise ValueError("the relay must write to a topic other than its source")
    projected = records.where(F.col("topic") == source_topic).select(
        F.lit(target_topic).alias("topic"),
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        "key",
        "value",
    )
    ids = ["source_topic", "source_partition", "source_offset"]

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = not_stored(batch, batch_id, out_path, ids, "source_offset")
        rows.write.mode("overwrite").parquet(batch_folder(out_path, batch_id))

    return _start(projected, checkpoint, write, _trigger(available_now, "10 seconds"))


def start_history_join(
    readings: DataFrame, tags: DataFrame, out_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Stream-stream inner join keeping both sides in state, so each pair is emitted once."""
    t = tags.select("tag_id", F.col("sensor_id").alias("t_sensor_id"), "tag")
    r = readings.select("reading_id", "sensor_id", "vc")
    joined = r.join(t, r["sensor_id"] == t["t_sensor_id"], "inner").select(
        "reading_id", "tag_id", "sensor_id", "vc", "tag"
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(out_path, batch_id))

    return _start(joined, checkpoint, write, _trigger(available_now, "10 seconds"))


def start_jdbc_export(
    readings: DataFrame,
    url: str,
    table: str,
    checkpoint: str,
    job: str,
    properties: dict[str, str] | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Insert arriving readings into a JDBC table every 3 seconds, 100 rows per insert batch.

    ``job`` names the stream among all that write to the table; use a new name with a new
    checkpoint. Each micro-batch goes in once, see :func:`tidewater.sinks.jdbc.insert_once`.
    """
    from tidewater.sinks.jdbc import insert_once, readings_rows

    def write(batch: DataFrame, batch_id: int) -> None:
        insert_once(batch, url, table, job, batch_id, properties, batch_size=100)

    return _start(readings_rows(readings), checkpoint, write, _trigger(available_now, "3 seconds"))


def interval_join_stream(
    levels: DataFrame, flows: DataFrame, lower: int = -4, upper: int = 2, delay: str | None = None
) -> DataFrame:
    """Stream-stream interval join in which no row is late, so that every pair is found.

    Both sides stay in the state store. With a ``delay``, rows further behind the newest event
    time are left out, and Spark clears state that the watermark has passed.
    """

    def timed(rows: DataFrame, column: str) -> DataFrame:
        return rows.withWatermark(column, delay) if delay else rows

    lv = levels.where("sensor_id IS NOT NULL AND ts IS NOT NULL").select(
        "reading_id", "sensor_id", "ts", "vc", F.timestamp_seconds("ts").alias("l_time")
    )
    fl = flows.where("sensor_id IS NOT NULL AND ts IS NOT NULL").select(
        "flow_id",
        F.col("sensor_id").alias("f_sensor_id"),
        F.col("ts").alias("flow_ts"),
        "flow",
        F.timestamp_seconds("ts").alias("f_time"),
    )
    lv, fl = timed(lv, "l_time"), timed(fl, "f_time")
    cond = (
        (lv["sensor_id"] == fl["f_sensor_id"])
        & (fl["f_time"] >= lv["l_time"] + F.expr(f"INTERVAL {lower} SECONDS"))
        & (fl["f_time"] <= lv["l_time"] + F.expr(f"INTERVAL {upper} SECONDS"))
    )
    return lv.join(fl, cond, "inner").select("reading_id", "flow_id", "sensor_id", "ts", "flow_ts", "vc", "flow")


def start_threshold_alerts(
    readings: DataFrame,
    updates_path: str,
    out_path: str,
    checkpoint: str,
    default: int = 10,
    available_now: bool = False,
) -> StreamingQuery:
    """Alert on arriving readings against the operator threshold in force at their arrival.

    Every micro-batch re-reads the update table, so a new threshold applies from the next
    batch on; the as-of lookup is the same scan the batch job uses.
    """
    from tidewater.operators.joins import as_of_latest
    from tidewater.plans.alerts import ALERT_COLUMNS, valid_thresholds

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rules = valid_thresholds(spark.read.parquet(updates_path)).select("update_id", "sent_at", "threshold")
        rows = batch.where(F.col("vc").isNotNull()).select(*ALERT_COLUMNS, "ingest_ts")
        joined = as_of_latest(rows, "ingest_ts", "reading_id", rules, "sent_at", "update_id", "threshold", "_t")
        alerts = joined.withColumn("threshold", F.coalesce(F.col("_t"), F.lit(default)).cast("int"))
        alerts = alerts.where(F.col("vc") > F.col("threshold")).select(*ALERT_COLUMNS, "threshold")
        alerts.write.mode("overwrite").parquet(batch_folder(out_path, batch_id))

    return _start(readings, checkpoint, write, _trigger(available_now, "10 seconds"))


def start_top_level_lists(
    readings: DataFrame, out_path: str, checkpoint: str, n: int = 2, available_now: bool = False
) -> StreamingQuery:
    """Per closed window, the list of the ``n`` most frequent levels and their counts."""

    def write(batch: DataFrame, batch_id: int) -> None:
        ranked = rank_windows(batch, n)
        lists = ranked.groupBy("window_start", "window_end").agg(
            F.sort_array(F.collect_list(F.struct("rnk", "vc", "cnt"))).alias("_t")
        )
        lists.select(
            "window_start", "window_end", F.col("_t.vc").alias("top_vc"), F.col("_t.cnt").alias("top_cnt")
        ).write.mode("overwrite").parquet(batch_folder(out_path, batch_id))

    return _start(level_counts_stream(readings), checkpoint, write, _trigger(available_now, "5 seconds"))


def start_value_export(lines: DataFrame, topic: str, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Publish arriving lines as value-only records of ``topic`` under ``path``, each line once.

    A micro-batch becomes visible in one step, also when it is run again after a failure.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        publish({"records": value_records(batch, topic)}, path, batch_id)

    return _start(lines, checkpoint, write, _trigger(available_now, "10 seconds"))


def start_site_report(readings: DataFrame, tags_path: str, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the daily site report at ``path`` up to date with arriving readings, revising earlier days."""
    from tidewater.plans.series import sound
    from tidewater.plans.sites import update_site_report

    def write(batch: DataFrame, batch_id: int) -> None:
        update_site_report(batch, batch.sparkSession.read.parquet(tags_path), path, batch_id)

    return _start(sound(readings), checkpoint, write, _trigger(available_now, "1 minute"))
