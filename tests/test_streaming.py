"""Streaming forms equal their batch forms, across restarts from the checkpoint."""

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.tables import SCHEMAS, at, readings_rows
from tidewater.plans.words import count_words
from tidewater.sources.inbox import parse_sensor_lines, read_landed_lines
from tidewater.streaming import jobs, state
from tidewater.streaming.sources import landed_lines, table_stream

# Made-up inbox lines: clean rows plus padded, short, decimal, header and empty lines.
INBOX = {
    "gw-a/f1.csv": ["ws-1,10,5", "ws-2,11,7", "ws-1, 12 ,8", "id,ts,vc", "ws-3,13"],
    "gw-a/f2.csv": ["ws-1,14,9,extra", "", "ws-2,15,12.5", "ws-2,16,-3\r", "ws-2,16,-3\r"],
    "gw-b/f3.csv": ["WS-1,17,4", "ws-1,18,99999999999", "ws-4,19,+6"],
}

# Made-up note lines with repeated lines and odd spacing.
NOTES = {
    "d1/n1.txt": ["alpha beta  gamma", "beta", "", "alpha beta  gamma"],
    "d1/n2.txt": ["Gamma gamma ", "  lead"],
    "d2/n3.txt": ["beta alpha", "tab\there"],
}


def land(folder, files):
    for name, lines in files.items():
        p = folder / name
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_text("\n".join(lines) + "\n")


def run_once(query):
    finished = query.awaitTermination(120)
    error = query.exception()
    query.stop()
    assert finished, "the stream did not finish its available input"
    assert error is None, str(error)


def test_inbox_ingest_resumes_without_loss_or_repeats(spark, tmp_path):
    inbox, out, bad, ckpt = (tmp_path / n for n in ("inbox", "readings", "quarantine", "ckpt"))
    first = {k: v for k, v in INBOX.items() if k != "gw-b/f3.csv"}
    land(inbox, first)
    lines = landed_lines(spark, str(inbox), max_files_per_trigger=1)
    run_once(jobs.start_inbox_ingest(lines, str(out), str(bad), str(ckpt), available_now=True))
    land(inbox, {"gw-b/f3.csv": INBOX["gw-b/f3.csv"]})
    lines = landed_lines(spark, str(inbox), max_files_per_trigger=1)
    run_once(jobs.start_inbox_ingest(lines, str(out), str(bad), str(ckpt), available_now=True))

    good = spark.read.parquet(str(out)).drop("batch_id")
    quarantined = spark.read.parquet(str(bad)).drop("batch_id")
    batch = parse_sensor_lines(read_landed_lines(spark, str(inbox)))
    assert spark_rows(good) == spark_rows(batch.where("good").select("file_name", "line_no", "sensor_id", "ts", "vc"))
    assert spark_rows(quarantined) == spark_rows(batch.where("not good").select("file_name", "line_no", "line"))
    total = sum(len(v) for v in INBOX.values())
    assert good.count() + quarantined.count() == total
    assert good.where("sensor_id = 'ws-2' and ts = 16").count() == 2


def test_word_count_restarts_to_exact_totals(spark, tmp_path):
    notes, table, ckpt = tmp_path / "notes", tmp_path / "counts", tmp_path / "ckpt"
    land(notes, {k: v for k, v in NOTES.items() if k.startswith("d1")})
    run_once(jobs.start_word_count(landed_lines(spark, str(notes), 1), str(table), str(ckpt), available_now=True))
    land(notes, {k: v for k, v in NOTES.items() if k.startswith("d2")})
    run_once(jobs.start_word_count(landed_lines(spark, str(notes), 1), str(table), str(ckpt), available_now=True))
    want = count_words(read_landed_lines(spark, str(notes)))
    totals = jobs.word_totals(spark, str(table))
    assert spark_rows(totals) == spark_rows(want)
    counts = {r.word: r.cnt for r in totals.collect()}
    assert counts["beta"] == 4 and counts["gamma"] == 3 and counts["Gamma"] == 1


def _write_readings(spark, folder, rows, files):
    per = (len(rows) + files - 1) // files
    for i in range(files):
        chunk = rows[i * per : (i + 1) * per]
        spark.createDataFrame(chunk, SCHEMAS["readings"]).coalesce(1).write.mode("append").parquet(str(folder))


def test_windowed_top_levels_stream_equals_batch(spark, tmp_path):
    src, out, ckpt = tmp_path / "src", tmp_path / "out", tmp_path / "ckpt"
    # In-order event times, so no row is late; the last rows lie far ahead to close windows.
    triples = [(f"ws-{i % 3}", 100 + i, [4, 5, 5, 6, 4, 5][i % 6]) for i in range(60)]
    triples += [("ws-0", 10_000, 1), ("ws-0", 20_000, 1)]
    rows = readings_rows(triples)
    _write_readings(spark, src, rows, 6)
    stream = table_stream(spark, str(src), spark.createDataFrame([], SCHEMAS["readings"]).schema)
    run_once(jobs.start_windowed_top_levels(stream, str(out), str(ckpt), available_now=True))
    got = spark.read.parquet(str(out)).drop("batch_id").where("window_end <= timestamp_seconds(1000)")

    from tidewater.plans.toplevels import ranked_levels, level_counts

    batch = spark.createDataFrame(rows, SCHEMAS["readings"])
    want = ranked_levels(level_counts(batch, ["ingest_ts", "reading_id"])).where("window_end <= timestamp_seconds(1000)")
    assert spark_rows(got) == spark_rows(want)
    assert got.count() > 0


def test_running_count_state_survives_restart(spark, tmp_path):
    src, out, ckpt = tmp_path / "src", tmp_path / "out", tmp_path / "ckpt"
    rows = [(i, None, i, i, at(i), ["gw-a", "gw-b"][i % 3 == 0]) for i in range(1, 41)]
    schema = spark.createDataFrame([], SCHEMAS["readings"]).schema
    _write_readings(spark, src, rows[:20], 2)

    def go():
        counts = state.running_count_stream(table_stream(spark, str(src), schema))
        q = (
            counts.writeStream.format("parquet")
            .option("path", str(out))
            .option("checkpointLocation", str(ckpt))
            .trigger(availableNow=True)
            .start()
        )
        run_once(q)

    go()
    _write_readings(spark, src, rows[20:], 2)
    go()
    got = {r.reading_id: (r.feed, r.n) for r in spark.read.parquet(str(out)).collect()}
    seen = {}
    want = {}
    for rid, _, _, _, _, feed in rows:
        seen[feed] = seen.get(feed, 0) + 1
        want[rid] = (feed, seen[feed])
    assert got == want


def test_relay_drops_replays_across_restart(spark, tmp_path):
    src, out, ckpt = tmp_path / "src", tmp_path / "out", tmp_path / "ckpt"
    ts = dt.datetime(2026, 3, 2)
    recs = [(b"k", f"v{i}".encode(), "raw", i % 2, i, ts + dt.timedelta(seconds=i), 0) for i in range(10)]
    schema = spark.createDataFrame([], SCHEMAS["log_records"]).schema
    spark.createDataFrame(recs[:6], schema).coalesce(1).write.mode("append").parquet(str(src))

    def stream():
        return table_stream(spark, str(src), schema)

    run_once(jobs.start_relay(stream(), "raw", "relayed", str(out), str(ckpt), available_now=True))
    # A replay of records 3..5 plus new records 6..9.
    spark.createDataFrame(recs[3:], schema).coalesce(1).write.mode("append").parquet(str(src))
    run_once(jobs.start_relay(stream(), "raw", "relayed", str(out), str(ckpt), available_now=True))
    got = spark.read.parquet(str(out)).drop("batch_id")
    assert got.count() == 10
    assert sorted(r.source_offset for r in got.collect()) == list(range(10))


def test_relay_keeps_a_log_partition_that_is_hours_behind(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    now = dt.datetime(2026, 3, 2, 12)
    recs = [(None, b"v", "raw", p, i, now - dt.timedelta(hours=5 * p, seconds=-i), 0) for i in range(6) for p in (0, 1)]
    schema = spark.createDataFrame([], SCHEMAS["log_records"]).schema
    for part in (recs[0::2], recs[1:7:2], recs[5:], recs[:4]):  # one partition first, then replays
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(src)
        stream = table_stream(spark, src, schema)
        run_once(jobs.start_relay(stream, "raw", "relayed", out, ckpt, available_now=True))
    got = [(r.source_partition, r.source_offset) for r in spark.read.parquet(out).collect()]
    assert sorted(got) == [(p, i) for p in (0, 1) for i in range(6)]


def test_interval_join_stream_pairs_very_late_rows(spark, tmp_path):
    lsrc, fsrc = str(tmp_path / "l"), str(tmp_path / "f")
    ls = lambda: table_stream(spark, lsrc, spark.createDataFrame([], SCHEMAS["readings"]).schema)
    fs = lambda: table_stream(spark, fsrc, spark.createDataFrame([], SCHEMAS["flow_readings"]).schema)
    for ts in (90_000, 500):  # the second pair is a day older than the first
        rows = readings_rows([("a", ts, 1)])
        spark.createDataFrame(rows, SCHEMAS["readings"]).coalesce(1).write.mode("append").parquet(lsrc)
        flows = [(ts, "a", ts + 1, 7, at(1), "f")]
        spark.createDataFrame(flows, SCHEMAS["flow_readings"]).coalesce(1).write.mode("append").parquet(fsrc)
        _run_to_parquet(jobs.interval_join_stream(ls(), fs()), tmp_path / "out", tmp_path / "ck")
    got = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sorted((r.ts, r.flow_ts) for r in got) == [(500, 501), (90_000, 90_001)]


def test_history_join_stream_equals_batch(spark, tmp_path):
    rsrc, tsrc, out, ckpt = (tmp_path / n for n in ("r", "t", "out", "ckpt"))
    rows = readings_rows([("a", 1, 1), ("b", 2, 2), (None, 3, 3), ("a", 4, None), ("c", 5, 5)])
    tags = [(1, "a", "weir", at(0)), (2, "a", None, at(1)), (3, "b", " gate", at(2)), (4, None, "x", at(3))]
    _write_readings(spark, rsrc, rows, 2)
    spark.createDataFrame(tags, SCHEMAS["sensor_tags"]).coalesce(1).write.parquet(str(tsrc))
    rs = table_stream(spark, str(rsrc), spark.createDataFrame([], SCHEMAS["readings"]).schema)
    ts_ = table_stream(spark, str(tsrc), spark.createDataFrame([], SCHEMAS["sensor_tags"]).schema)
    run_once(jobs.start_history_join(rs, ts_, str(out), str(ckpt), available_now=True))
    got = {(r.reading_id, r.tag_id) for r in spark.read.parquet(str(out)).collect()}
    assert got == {(1, 1), (1, 2), (4, 1), (4, 2), (2, 3)}


def test_marked_stream_equals_batch_lateness(spark, tmp_path):
    from tidewater.plans.lateness import late_aware_window_sums, late_data_output
    from tidewater.streaming import marked
    from tests.tables import write_tables

    # Event times arriving out of order, across several micro-batches.
    trace = [1, 5, 10, 11, 8, 9, 13, 4, 14, 6, 18, 19, 2, 25, 21, 40, 22, 38, 41, 30, 29, 55, 12, 50]
    rows = readings_rows([(["s1", "s2"][i % 2], t, i % 7) for i, t in enumerate(trace)])
    src = tmp_path / "src"
    _write_readings(spark, src, rows, 6)
    schema = spark.createDataFrame([], SCHEMAS["readings"]).schema

    sums, late, st, ck = (str(tmp_path / n) for n in ("sums", "late", "state", "ckpt"))
    run_once(marked.start_late_aware_sums(table_stream(spark, str(src), schema), sums, late, st, ck, available_now=True))
    out, late2, st2, ck2 = (str(tmp_path / n) for n in ("out", "late2", "state2", "ckpt2"))
    run_once(marked.start_late_data_output(table_stream(spark, str(src), schema), out, late2, st2, ck2, available_now=True))

    folder = write_tables(spark, tmp_path / "t", readings=rows)
    assert spark_rows(marked.final_sums(spark, sums)) == spark_rows(late_aware_window_sums(spark, folder))
    got = spark.read.parquet(out).drop("batch_id")
    assert spark_rows(got) == spark_rows(late_data_output(spark, folder))
    dropped = spark.read.parquet(late2).drop("batch_id")
    assert spark_rows(dropped) == spark_rows(got.where("status = 'dropped'"))
    assert spark.read.parquet(late).count() == dropped.count() > 0


def _run_to_parquet(df, out, ckpt):
    q = df.writeStream.format("parquet").option("path", str(out)).option("checkpointLocation", str(ckpt))
    run_once(q.trigger(availableNow=True).start())


def test_tws_rolling_sum_and_count_windows_equal_batch(spark, tmp_path):
    from tidewater.plans.rolling import rolling_sum
    from tidewater.plans.windows import count_window_tumbling
    from tests.tables import write_tables

    triples = [(["a", "b", "a", "c"][i % 4], 100 + i, (i * 5) % 17 - 4) for i in range(47)]
    rows = readings_rows(triples)
    src = tmp_path / "src"
    schema = spark.createDataFrame([], SCHEMAS["readings"]).schema
    _write_readings(spark, src, rows[:20], 2)
    for step in range(2):
        _run_to_parquet(state.rolling_sum_stream(table_stream(spark, str(src), schema)), tmp_path / "sum", tmp_path / "c1")
        _run_to_parquet(state.count_window_stream(table_stream(spark, str(src), schema)), tmp_path / "cw", tmp_path / "c2")
        if step == 0:
            _write_readings(spark, src, rows[20:], 3)
    folder = write_tables(spark, tmp_path / "t", readings=rows)
    assert spark_rows(spark.read.parquet(str(tmp_path / "sum"))) == spark_rows(rolling_sum(spark, folder))
    assert spark_rows(spark.read.parquet(str(tmp_path / "cw"))) == spark_rows(count_window_tumbling(spark, folder))


def test_interval_join_stream_equals_batch(spark, tmp_path):
    from tidewater.plans.joins import interval_join
    from tests.tables import write_tables

    levels = readings_rows([(["a", "b"][i % 2], 100 + 2 * i, i) for i in range(30)])
    flows = [(500 + i, ["a", "b"][i % 3 % 2], 101 + 2 * i, i * 10, at(i), "f") for i in range(30)]
    lsrc, fsrc = tmp_path / "l", tmp_path / "f"
    _write_readings(spark, lsrc, levels, 3)
    spark.createDataFrame(flows, SCHEMAS["flow_readings"]).coalesce(1).write.parquet(str(fsrc))
    ls = table_stream(spark, str(lsrc), spark.createDataFrame([], SCHEMAS["readings"]).schema)
    fs = table_stream(spark, str(fsrc), spark.createDataFrame([], SCHEMAS["flow_readings"]).schema)
    _run_to_parquet(jobs.interval_join_stream(ls, fs), tmp_path / "out", tmp_path / "ck")
    folder = write_tables(spark, tmp_path / "t", readings=levels, flow_readings=flows)
    assert spark_rows(spark.read.parquet(str(tmp_path / "out"))) == spark_rows(interval_join(spark, folder))


def test_threshold_alert_stream_equals_batch(spark, tmp_path):
    from tidewater.plans.alerts import dynamic_threshold_alerts
    from tests.tables import write_tables

    rows = readings_rows([("a", i, (i * 7) % 40) for i in range(40)], spacing=10)
    # Made-up operator messages, including padded, invalid and tied updates.
    ups = [(1, at(55), " 20"), (2, at(120), "abc"), (3, at(200), "30"), (4, at(200), "+5"), (5, at(300), None)]
    src, upd = tmp_path / "src", tmp_path / "upd"
    _write_readings(spark, src, rows, 4)
    spark.createDataFrame(ups, SCHEMAS["threshold_updates"]).coalesce(1).write.parquet(str(upd))
    stream = table_stream(spark, str(src), spark.createDataFrame([], SCHEMAS["readings"]).schema)
    out, ck = tmp_path / "out", tmp_path / "ck"
    run_once(jobs.start_threshold_alerts(stream, str(upd), str(out), str(ck), available_now=True))
    folder = write_tables(spark, tmp_path / "t", readings=rows, threshold_updates=ups)
    want = dynamic_threshold_alerts(spark, folder)
    assert spark_rows(spark.read.parquet(str(out)).drop("batch_id")) == spark_rows(want)
    assert {r.threshold for r in want.collect()} == {10, 20, 5}


def test_event_time_timers_fire_once_past_the_watermark(spark, tmp_path):
    from tidewater.plans.timers import event_time_deadlines
    from tests.tables import write_tables

    # In-order event times with repeats, so no row is behind the watermark.
    triples = [(["a", "b"][i % 2], 100 + i // 3, 1) for i in range(60)]
    rows = readings_rows(triples)
    src = tmp_path / "src"
    _write_readings(spark, src, rows, 5)
    stream = table_stream(spark, str(src), spark.createDataFrame([], SCHEMAS["readings"]).schema)
    _run_to_parquet(state.deadline_timers_stream(stream), tmp_path / "out", tmp_path / "ck")
    got = spark.read.parquet(str(tmp_path / "out"))
    folder = write_tables(spark, tmp_path / "t", readings=rows)
    want = event_time_deadlines(spark, folder)
    assert spark_rows(got) == spark_rows(want)
    assert got.count() > 0


def test_arrival_windows_and_sessions_on_a_stream(spark, tmp_path):
    from tidewater.operators.windows import gap_sessions, time_window_sums

    # Arrivals with gaps of 1 to 9 seconds, then one far-future arrival to close every window.
    gaps = [1, 2, 6, 1, 5, 9, 2, 2, 7, 1, 3, 8]
    t, rows = 0.0, []
    for i, g in enumerate(gaps * 3):
        t += g
        rows.append((i + 1, ["a", "b"][i % 2], 100 + i, i % 5, at(t), "f"))
    rows.append((999, "z", 1, 1, at(t + 3600), "f"))
    src = tmp_path / "src"
    _write_readings(spark, src, rows, 4)
    schema = spark.createDataFrame([], SCHEMAS["readings"]).schema

    def stream():
        return table_stream(spark, str(src), schema).withWatermark("ingest_ts", "0 seconds")

    _run_to_parquet(time_window_sums(stream(), ["sensor_id"], "ingest_ts", "10 seconds", "2 seconds"), tmp_path / "w", tmp_path / "c1")
    _run_to_parquet(gap_sessions(stream(), ["sensor_id"], "ingest_ts", 5), tmp_path / "s", tmp_path / "c2")
    batch = spark.createDataFrame(rows, schema).where("sensor_id <> 'z'")
    want_w = time_window_sums(batch, ["sensor_id"], "ingest_ts", "10 seconds", "2 seconds")
    want_s = gap_sessions(batch, ["sensor_id"], "ingest_ts", 5)
    got_w = spark.read.parquet(str(tmp_path / "w")).where("sensor_id <> 'z'")
    got_s = spark.read.parquet(str(tmp_path / "s")).where("sensor_id <> 'z'")
    assert spark_rows(got_w) == spark_rows(want_w)
    assert spark_rows(got_s) == spark_rows(want_s)


def test_jump_alert_stream_equals_batch(spark, tmp_path):
    from tidewater.plans.alerts import jump_alerts
    from tests.tables import write_tables

    levels = [5, 30, 31, 10, 60, 55, 70, 2, 3, 40, 39, 90, 1]
    rows = readings_rows([(["a", "b", None][i % 3], i, v) for i, v in enumerate(levels * 3)])
    src = tmp_path / "src"
    _write_readings(spark, src, rows, 4)
    stream = table_stream(spark, str(src), spark.createDataFrame([], SCHEMAS["readings"]).schema)
    _run_to_parquet(state.jump_alerts_stream(stream), tmp_path / "out", tmp_path / "ck")
    folder = write_tables(spark, tmp_path / "t", readings=rows)
    assert spark_rows(spark.read.parquet(str(tmp_path / "out"))) == spark_rows(jump_alerts(spark, folder))


def test_running_word_count_stream_equals_batch(spark, tmp_path):
    from tidewater.plans.words import LINE_ORDER, word_occurrences
    from tidewater.operators.scan import Agg, running

    notes = tmp_path / "notes"
    land(notes, {k: v for k, v in NOTES.items() if k.startswith("d1")})
    out, ck = tmp_path / "out", tmp_path / "ck"
    _run_to_parquet(state.running_word_count_stream(landed_lines(spark, str(notes), 1)), out, ck)
    land(notes, {k: v for k, v in NOTES.items() if k.startswith("d2")})
    _run_to_parquet(state.running_word_count_stream(landed_lines(spark, str(notes), 1)), out, ck)
    occ = word_occurrences(read_landed_lines(spark, str(notes))).withColumn("_one", F.lit(1))
    want = running(occ, [*LINE_ORDER, "pos"], [Agg("count", "_one", "cnt")], keys=["word"]).select(
        "file_name", "line_no", F.col("pos").cast("int"), "word", "cnt"
    )
    assert spark_rows(spark.read.parquet(str(out))) == spark_rows(want)


def test_histogram_stream_equals_batch(spark, tmp_path):
    from tidewater.plans.rolling import running_histogram_levels
    from tests.tables import write_tables

    rows = readings_rows([(["a", "b"][i % 2], i, (i * 3) % 5) for i in range(40)])
    src = tmp_path / "src"
    _write_readings(spark, src, rows[:15], 2)
    schema = spark.createDataFrame([], SCHEMAS["readings"]).schema
    _run_to_parquet(state.running_histogram_stream(table_stream(spark, str(src), schema)), tmp_path / "o", tmp_path / "c")
    _write_readings(spark, src, rows[15:], 2)
    _run_to_parquet(state.running_histogram_stream(table_stream(spark, str(src), schema)), tmp_path / "o", tmp_path / "c")
    folder = write_tables(spark, tmp_path / "t", readings=rows)
    assert spark_rows(spark.read.parquet(str(tmp_path / "o"))) == spark_rows(running_histogram_levels(spark, folder))


def test_top_level_lists_stream_equals_batch(spark, tmp_path):
    from tidewater.plans.toplevels import top_levels_window_all
    from tests.tables import write_tables

    triples = [(f"ws-{i % 4}", 200 + i, [7, 8, 8, 9, 7, 7][i % 6]) for i in range(50)]
    triples += [("ws-0", 50_000, 1), ("ws-0", 90_000, 1)]
    rows = readings_rows(triples)
    src = tmp_path / "src"
    _write_readings(spark, src, rows, 5)
    stream = table_stream(spark, str(src), spark.createDataFrame([], SCHEMAS["readings"]).schema)
    run_once(jobs.start_top_level_lists(stream, str(tmp_path / "out"), str(tmp_path / "ck"), available_now=True))
    got = spark.read.parquet(str(tmp_path / "out")).drop("batch_id").where("window_end <= timestamp_seconds(1000)")
    folder = write_tables(spark, tmp_path / "t", readings=rows)
    want = top_levels_window_all(spark, folder).where("window_end <= timestamp_seconds(1000)")
    assert spark_rows(got) == spark_rows(want) and got.count() > 0


def test_log_ingest_counts_replays_once_and_ignores_other_topics(spark, tmp_path):
    # Made-up records: good, short, non-UTF-8 and null values; one partition is five hours behind.
    values = [b"s1,10,5", b"s2,11", b"\xff\xfe,1,2", None, b"s1, 12 ,+7"]
    rows = [(None, v, "water.levels.raw", p, o, at(o - 18_000 * p), 0) for p in (0, 1) for o, v in enumerate(values)]
    other = [(None, b"s1,10,5", "elsewhere", 0, 99, at(1), 0)]
    src, good, bad, ck = (tmp_path / n for n in ("src", "good", "bad", "ck"))
    schema = spark.createDataFrame([], SCHEMAS["log_records"]).schema
    for part in (rows[:7], [*rows[3:], *other, rows[0]]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(str(src))
        run_once(jobs.start_log_ingest(table_stream(spark, str(src), schema), str(good), str(bad), str(ck), "water.levels.raw", available_now=True))
    found = spark.read.parquet(str(good)).collect()
    assert sorted((r.partition, r.offset, r.sensor_id, r.ts, r.vc) for r in found) == [
        (0, 0, "s1", 10, 5), (0, 4, "s1", 12, 7), (1, 0, "s1", 10, 5), (1, 4, "s1", 12, 7)
    ]
    quarantined = sorted((r.partition, r.offset) for r in spark.read.parquet(str(bad)).collect())
    assert quarantined == [(p, o) for p in (0, 1) for o in (1, 2, 3)]


def test_late_interval_join_stream_equals_batch_on_all_three_outputs(spark, tmp_path):
    from tidewater.plans.joins import interval_join_late_outputs
    from tests.tables import write_tables
    from tidewater.streaming.marked import start_interval_join_late

    # Event times that now and then fall back by up to nine seconds.
    levels = readings_rows([("ab"[i % 2], 100 + i - 9 * (i % 7 == 3), i) for i in range(40)])
    flows = [(500 + i, "ab"[i // 2 % 2], 100 + i - 8 * (i % 5 == 4), i * 10, at(i), "f") for i in range(40)]
    schemas = {t: spark.createDataFrame([], SCHEMAS[t]).schema for t in ("readings", "flow_readings")}
    paths = [str(tmp_path / n) for n in ("joined", "left", "right", "state", "ck")]
    for part in (slice(0, 15), slice(15, 40)):
        streams = []
        for name, rows in (("readings", levels), ("flow_readings", flows)):
            spark.createDataFrame(rows[part], schemas[name]).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
            streams.append(table_stream(spark, str(tmp_path / name), schemas[name]))
        run_once(start_interval_join_late(*streams, *paths, available_now=True))
    want = interval_join_late_outputs(spark, write_tables(spark, tmp_path / "t", readings=levels, flow_readings=flows))
    for path, rows in zip(paths, want.values()):
        got = spark.read.parquet(path).select(*rows.columns)
        assert got.count() > 0 and spark_rows(got) == spark_rows(rows)


def test_highest_levels_and_expiring_jumps_on_a_stream_equal_batch(spark, tmp_path):
    from tidewater.plans.alerts import jump_alerts_ttl
    from tidewater.plans.rolling import running_top3
    from tests.tables import write_tables

    # Arrivals 2.5 seconds apart: a sensor's level expires after exactly two steps.
    rows = readings_rows([("aab"[i % 3], i, (i * 29) % 53) for i in range(40)], spacing=2.5)
    schema = spark.createDataFrame([], SCHEMAS["readings"]).schema
    src = tmp_path / "src"
    for part in (rows[:17], rows[17:]):
        _write_readings(spark, src, part, 1)
        _run_to_parquet(state.highest_levels_stream(table_stream(spark, str(src), schema)), tmp_path / "top", tmp_path / "c1")
        _run_to_parquet(state.jump_alerts_stream(table_stream(spark, str(src), schema), 5), tmp_path / "jump", tmp_path / "c2")
    folder = write_tables(spark, tmp_path / "t", readings=rows)
    assert spark_rows(spark.read.parquet(str(tmp_path / "top"))) == spark_rows(running_top3(spark, folder))
    assert spark_rows(spark.read.parquet(str(tmp_path / "jump"))) == spark_rows(jump_alerts_ttl(spark, folder))


def test_sessions_close_while_the_stream_is_silent(spark, tmp_path):
    import time

    from tidewater.plans.windows import session_window
    from tests.tables import write_tables

    rows = [(i, "ab"[i % 2], i, i, at(t), "f") for i, t in enumerate([0, 1, 5, 6.5, 10, 11.5, 30, 31, 35.5, 36])]
    src, out = tmp_path / "src", tmp_path / "out"
    _write_readings(spark, src, rows, 1)
    stream = table_stream(spark, str(src), spark.createDataFrame([], SCHEMAS["readings"]).schema)
    want = spark_rows(session_window(spark, write_tables(spark, tmp_path / "t", readings=rows)))
    sessions = state.quiet_sessions_stream(stream)
    writer = sessions.writeStream.format("parquet").option("path", str(out))
    query = writer.option("checkpointLocation", str(tmp_path / "ck")).trigger(processingTime="1 second").start()
    try:
        end = time.monotonic() + 90
        got = None
        while got != want and time.monotonic() < end:
            time.sleep(2)
            assert query.isActive, query.exception()
            if list(out.glob("_spark_metadata/*")):
                # The first batches may have no sessions, and so no file that tells the columns.
                got = spark_rows(spark.read.schema(sessions.schema).parquet(str(out)))
    finally:
        query.stop()
    assert got == want
