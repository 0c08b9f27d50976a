"""Custom stateful operators on ``transformWithStateInPandas``.

Within a micro-batch a key's rows are gathered and sorted by arrival order before they
are folded into the key's state, so the result equals the batch scan when micro-batches
arrive in arrival order. State lives in the checkpointed state store (RocksDB), so a
restarted query continues from the stored values.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidewater.operators.udfs import ship_by_value

ship_by_value(__name__)


def _sorted(rows: Iterator[pd.DataFrame], order: Sequence[str]) -> pd.DataFrame:
    return pd.concat(list(rows), ignore_index=True).sort_values(list(order), kind="stable")


class RunningCount(StatefulProcessor):
    """Per key, the number of rows so far, emitted for every row."""

    order = ("ingest_ts", "reading_id")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted(rows, self.order)
        start = int(self.count.get()[0]) if self.count.exists() else 0
        n = start + np.arange(1, len(pdf) + 1, dtype="int64")
        self.count.update((int(n[-1]),))
        yield pd.DataFrame({"reading_id": pdf["reading_id"].to_numpy(), "feed": key[0], "n": n})

    def close(self) -> None:
        pass


class JumpDetector(StatefulProcessor):
    """Per sensor, alert when the level moves by more than ``jump`` from the last one kept.

    With ``keep_seconds``, a level is forgotten (and counts as 0) that long after it arrived.
    """

    order = ("arrived_us", "reading_id")
    jump = 10

    def __init__(self, keep_seconds: float | None = None) -> None:
        self.keep_us = keep_seconds and int(keep_seconds * 1_000_000)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "vc int, arrived_us long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted(rows, self.order)
        vc, at = (pdf[c].astype("int64").to_numpy() for c in ("vc", "arrived_us"))
        prev, since = self.last.get() if self.last.exists() else (0, at[0])
        prevs = np.concatenate([[int(prev)], vc[:-1]])
        if self.keep_us:
            prevs[np.diff(at, prepend=int(since)) >= self.keep_us] = 0
        self.last.update((int(vc[-1]), int(at[-1])))
        hit = np.abs(vc - prevs) > self.jump
        out = pdf.loc[hit, ["reading_id", "sensor_id", "ts", "vc"]].copy()
        out["prev_vc"] = prevs[hit].astype("int32")
        yield out


class RollingSum(StatefulProcessor):
    """Per sensor, the running level sum and the event time of the sensor's first reading."""

    order = ("ingest_ts", "reading_id")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.acc = handle.getValueState("acc", "vc_sum long, first_ts long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted(rows, self.order)
        total, first = (int(x) for x in self.acc.get()) if self.acc.exists() else (0, int(pdf["ts"].iloc[0]))
        sums = total + np.cumsum(pdf["vc"].astype("int64").to_numpy())
        self.acc.update((int(sums[-1]), first))
        yield pd.DataFrame({"reading_id": pdf["reading_id"].to_numpy(), "sensor_id": key[0], "ts": first, "vc_sum": sums})


class CountWindow(StatefulProcessor):
    """Per sensor, every full group of ``size`` readings; the unfilled tail waits in list state."""

    order = ("ingest_ts", "reading_id")
    size = 5

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.pending = handle.getListState("pending", "reading_id long, vc int")
        self.windows = handle.getValueState("windows", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted(rows, self.order)
        held = list(self.pending.get()) if self.pending.exists() else []
        ids = [int(r[0]) for r in held] + pdf["reading_id"].astype("int64").tolist()
        vcs = [int(r[1]) for r in held] + pdf["vc"].astype("int64").tolist()
        done = self.windows.get()[0] if self.windows.exists() else 0
        full = len(ids) // self.size
        out = {"sensor_id": [], "window_no": [], "last_reading_id": [], "vcs": [], "vc_sum": []}
        for w in range(full):
            chunk = slice(w * self.size, (w + 1) * self.size)
            out["sensor_id"].append(key[0])
            out["window_no"].append(int(done) + w)
            out["last_reading_id"].append(ids[chunk][-1])
            out["vcs"].append(vcs[chunk])
            out["vc_sum"].append(int(sum(vcs[chunk])))
        rest = full * self.size
        self.pending.clear()
        if rest < len(ids):
            self.pending.put(list(zip(ids[rest:], vcs[rest:])))
        self.windows.update((int(done) + full,))
        if full:
            yield pd.DataFrame(out)


class DeadlineTimers(StatefulProcessor):
    """Per sensor, one event-time timer per distinct deadline ``ts + after`` seconds.

    Registrations of a pending deadline are counted in map state; the timer is set 1 ms
    after the deadline, so it fires once the watermark (largest event time minus the
    delay) is past the deadline, and the count is emitted and cleared.
    """

    after_s = 5

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.counts = handle.getMapState("counts", "deadline_ms long", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True)
        deadlines = (pdf["ts"].astype("int64") + self.after_s) * 1000
        for deadline, n in deadlines.value_counts().items():
            d = (int(deadline),)
            held = int(self.counts.getValue(d)[0]) if self.counts.containsKey(d) else 0
            if held == 0:
                self.handle.registerTimer(int(deadline) + 1)
            self.counts.updateValue(d, (held + int(n),))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        deadline = int(expiredTimerInfo.getExpiryTimeInMs()) - 1
        d = (deadline,)
        n = int(self.counts.getValue(d)[0]) if self.counts.containsKey(d) else 0
        self.counts.removeKey(d)
        yield pd.DataFrame({"sensor_id": [key[0]], "deadline_ms": [deadline], "registrations": [n]})


def deadline_timers_stream(readings: DataFrame, delay: str = "3 seconds") -> DataFrame:
    """Streaming event-time deadlines per sensor, fired by a watermark ``delay`` behind."""
    rows = readings.where("sensor_id IS NOT NULL AND ts IS NOT NULL").select(
        "sensor_id", "ts", F.timestamp_seconds("ts").alias("event_time")
    )
    fired = rows.withWatermark("event_time", delay).groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=DeadlineTimers(),
        outputStructType="sensor_id string, deadline_ms long, registrations long",
        outputMode="Append",
        timeMode="EventTime",
    )
    return fired.select("sensor_id", F.timestamp_millis("deadline_ms").alias("deadline"), "registrations")


class OccurrenceCount(StatefulProcessor):
    """Per word, the number of occurrences so far, emitted at every occurrence."""

    order = ("arrived_at", "file_name", "line_no", "pos")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted(rows, self.order)
        start = int(self.count.get()[0]) if self.count.exists() else 0
        n = start + np.arange(1, len(pdf) + 1, dtype="int64")
        self.count.update((int(n[-1]),))
        yield pd.DataFrame(
            {
                "file_name": pdf["file_name"].to_numpy(),
                "line_no": pdf["line_no"].astype("int32").to_numpy(),
                "pos": pdf["pos"].astype("int32").to_numpy(),
                "word": key[0],
                "cnt": n,
            }
        )


def running_word_count_stream(lines: DataFrame) -> DataFrame:
    """Streaming word count that emits the count so far at every occurrence of a word."""
    from tidewater.plans.words import word_occurrences

    occ = word_occurrences(lines)
    return occ.groupBy("word").transformWithStateInPandas(
        statefulProcessor=OccurrenceCount(),
        outputStructType="file_name string, line_no int, pos int, word string, cnt long",
        outputMode="Append",
        timeMode="None",
    )


class LevelHistogram(StatefulProcessor):
    """Per sensor, a level-to-count map in map state; every reading emits the full map so far."""

    order = ("ingest_ts", "reading_id")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.hist = handle.getMapState("hist", "vc int", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted(rows, self.order)
        counts = {int(k[0]): int(v[0]) for k, v in self.hist.iterator()} if self.hist.exists() else {}
        maps = []
        for v in pdf["vc"].astype("int64").to_numpy():
            counts[int(v)] = counts.get(int(v), 0) + 1
            maps.append(dict(counts))
        for v in set(pdf["vc"].astype("int64").tolist()):
            self.hist.updateValue((int(v),), (counts[int(v)],))
        yield pd.DataFrame({"reading_id": pdf["reading_id"].to_numpy(), "sensor_id": key[0], "histogram": maps})


def running_histogram_stream(readings: DataFrame) -> DataFrame:
    """Streaming per-sensor level histogram kept in map state."""
    rows = readings.where("sensor_id IS NOT NULL AND vc IS NOT NULL").select("reading_id", "sensor_id", "vc", "ingest_ts")
    return rows.groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=LevelHistogram(),
        outputStructType="reading_id long, sensor_id string, histogram map<int,bigint>",
        outputMode="Append",
        timeMode="None",
    )


def rolling_sum_stream(readings: DataFrame) -> DataFrame:
    """Streaming running level sum per sensor with ``(sum, first ts)`` value state."""
    rows = readings.where("sensor_id IS NOT NULL AND vc IS NOT NULL").select("reading_id", "sensor_id", "ts", "vc", "ingest_ts")
    return rows.groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=RollingSum(),
        outputStructType="reading_id long, sensor_id string, ts long, vc_sum long",
        outputMode="Append",
        timeMode="None",
    )


def count_window_stream(readings: DataFrame) -> DataFrame:
    """Streaming tumbling count windows of five readings per sensor with list state."""
    rows = readings.where("sensor_id IS NOT NULL AND vc IS NOT NULL").select("reading_id", "sensor_id", "vc", "ingest_ts")
    return rows.groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=CountWindow(),
        outputStructType="sensor_id string, window_no long, last_reading_id long, vcs array<int>, vc_sum long",
        outputMode="Append",
        timeMode="None",
    )


def running_count_stream(readings: DataFrame, key: str = "feed") -> DataFrame:
    """Streaming per-key running row count with value state."""
    rows = readings.select("reading_id", key, "ingest_ts")
    return rows.groupBy(key).transformWithStateInPandas(
        statefulProcessor=RunningCount(),
        outputStructType="reading_id long, feed string, n long",
        outputMode="Append",
        timeMode="None",
    )


class HighestLevels(StatefulProcessor):
    """Per sensor, its ``size`` highest levels in list state; every reading emits them, highest first."""

    order = ("arrived_us", "reading_id")
    size = 3

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.levels = handle.getListState("levels", "vc int")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted(rows, self.order)
        top = [int(r[0]) for r in self.levels.get()] if self.levels.exists() else []
        tops = []
        for vc in pdf["vc"].tolist():
            top = sorted([*top, vc], reverse=True)[: self.size]
            tops.append(top)
        self.levels.put([(vc,) for vc in top])
        yield pd.DataFrame({"reading_id": pdf["reading_id"].to_numpy(), "sensor_id": key[0], "top3": tops})


class QuietSessions(StatefulProcessor):
    """Per sensor, sessions of arrivals at most ``gap_seconds`` apart, closed also while nothing arrives.

    Rows are cut into sessions by their arrival times. The last session of a batch stays open in
    value state until a later row lies beyond its gap, or a timer finds that no row came for
    ``gap_seconds`` of the clock.
    """

    order = ("arrived_us",)

    def __init__(self, gap_seconds: int = 5) -> None:
        self.gap_ms = gap_seconds * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open", "start_us long, last_us long, cnt long, vc_sum long, due_ms long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted(rows, self.order)
        own = pd.DataFrame({"start_us": pdf["arrived_us"], "last_us": pdf["arrived_us"], "cnt": 1, "vc_sum": pdf["vc"]})
        if self.open.exists():
            *held, due_ms = (int(x) for x in self.open.get())
            own = pd.concat([pd.DataFrame([held], columns=own.columns), own], ignore_index=True)
            self.handle.deleteTimer(due_ms)
        number = (own["start_us"] - own["last_us"].cummax().shift() > self.gap_ms * 1000).cumsum()
        sums = {"start_us": "min", "last_us": "max", "cnt": "sum", "vc_sum": "sum"}
        sessions = own.astype("int64").groupby(number.to_numpy()).agg(sums)
        due_ms = int(timerValues.getCurrentProcessingTimeInMs()) + self.gap_ms
        self.open.update((*(int(x) for x in sessions.iloc[-1]), due_ms))
        self.handle.registerTimer(due_ms)
        yield self._closed(key, sessions.iloc[:-1])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.open.exists():
            *held, _ = self.open.get()
            self.open.clear()
            yield self._closed(key, pd.DataFrame([held], columns=["start_us", "last_us", "cnt", "vc_sum"]))

    def _closed(self, key, sessions: pd.DataFrame) -> pd.DataFrame:
        return sessions.assign(sensor_id=key[0], end_us=sessions["last_us"] + self.gap_ms * 1000)[
            ["sensor_id", "start_us", "end_us", "cnt", "vc_sum"]
        ]


def _arrivals(readings: DataFrame) -> DataFrame:
    """Readings with a sensor and a level, and their arrival in microseconds."""
    rows = readings.where("sensor_id IS NOT NULL AND vc IS NOT NULL")
    return rows.select("reading_id", "sensor_id", "ts", "vc", F.unix_micros("ingest_ts").alias("arrived_us"))


def highest_levels_stream(readings: DataFrame) -> DataFrame:
    """Streaming top three levels per sensor so far; the state is those three values."""
    return _arrivals(readings).groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=HighestLevels(),
        outputStructType="reading_id long, sensor_id string, top3 array<int>",
        outputMode="Append",
        timeMode="None",
    )


def quiet_sessions_stream(readings: DataFrame, gap_seconds: int = 5) -> DataFrame:
    """Streaming sessions per sensor that close after ``gap_seconds`` of silence, also of the whole stream."""
    closed = _arrivals(readings).groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=QuietSessions(gap_seconds),
        outputStructType="sensor_id string, start_us long, end_us long, cnt long, vc_sum long",
        outputMode="Append",
        timeMode="ProcessingTime",
    )
    bounds = [F.timestamp_micros("start_us").alias("session_start"), F.timestamp_micros("end_us").alias("session_end")]
    return closed.select("sensor_id", *bounds, "cnt", "vc_sum")


def jump_alerts_stream(readings: DataFrame, keep_seconds: float | None = None) -> DataFrame:
    """Streaming jump alerts with the previous level in value state, for ``keep_seconds`` if given."""
    return _arrivals(readings).groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=JumpDetector(keep_seconds),
        outputStructType="reading_id long, sensor_id string, ts long, vc int, prev_vc int",
        outputMode="Append",
        timeMode="None",
    )


class ShardCounter(StatefulProcessor):
    """Per shard, the running number of rows, and the place in arrival order of the last one counted.

    Rows up to that place are passed over, so a source that is read again adds nothing.
    """

    order = ("arrived_us", "reading_id")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", COUNTED)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        self.count.update(tuple(int(x) for x in initialState[["n", "last_us", "last_id"]].iloc[0]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        n, last = 0, None
        if self.count.exists():
            n, *last = (int(x) for x in self.count.get())
        pdf = _sorted(rows, self.order)
        at, ids = (pdf[c].astype("int64").to_numpy() for c in self.order)
        if last:
            new = (at > last[0]) | ((at == last[0]) & (ids > last[1]))
            at, ids = at[new], ids[new]
        if len(ids):
            self.count.update((n + len(ids), int(at[-1]), int(ids[-1])))
            yield pd.DataFrame({"reading_id": ids, "feed": key[0], "n": n + np.arange(1, len(ids) + 1, dtype="int64")})


COUNTED = "n long, last_us long, last_id long"


def shard_counts_stream(readings: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Streaming running row count per gateway feed.

    Spark fixes the number of state partitions with the checkpoint. To go on with another number,
    start with a new checkpoint and give `stored_shard_counts` of the old one as ``earlier``.
    """
    rows = readings.select("reading_id", "feed", F.unix_micros("ingest_ts").alias("arrived_us"))
    return rows.groupBy("feed").transformWithStateInPandas(
        statefulProcessor=ShardCounter(),
        outputStructType="reading_id long, feed string, n long",
        outputMode="Append",
        timeMode="None",
        initialState=None if earlier is None else earlier.groupBy("feed"),
    )


def stored_shard_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The counts in the state of a stopped `shard_counts_stream`: feed, n, last_us, last_id."""
    state = spark.read.format("statestore").option("stateVarName", "count").load(checkpoint)
    return state.select("key.feed", "value.*")
