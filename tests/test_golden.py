"""Golden cases: small inputs with results worked out by hand."""

from pyspark.sql import functions as F

from tests.tables import at, readings_rows, write_tables
from tidewater.registry import QUERIES

SIMPLE = [("s1", 1, 1), ("s1", 2, 11), ("s1", 3, 8), ("s2", 2, 2), ("s3", 3, 3)]


def run(spark, tmp_path, name, **tables):
    folder = write_tables(spark, tmp_path / "t", **tables)
    return QUERIES[name](spark, folder)


def s1(df, *cols):
    return [tuple(r) for r in df.where(F.col("sensor_id") == "s1").orderBy("reading_id").select(*cols).collect()]


def test_rolling_aggregates(spark, tmp_path):
    r = readings_rows(SIMPLE)
    folder = write_tables(spark, tmp_path / "t", readings=r)

    def q(name):
        return QUERIES[name](spark, folder)

    assert s1(q("rolling_sum"), "ts", "vc_sum") == [(1, 1), (1, 12), (1, 20)]
    assert s1(q("rolling_min"), "ts", "vc_min") == [(1, 1), (1, 1), (1, 1)]
    assert s1(q("rolling_max"), "ts", "vc_max") == [(1, 1), (1, 11), (1, 11)]
    assert s1(q("rolling_min_by"), "ts", "vc") == [(1, 1), (1, 1), (1, 1)]
    assert s1(q("rolling_max_by"), "ts", "vc") == [(1, 1), (2, 11), (2, 11)]
    assert s1(q("rolling_reduce"), "ts", "vc_sum") == [(1, 1), (2, 12), (3, 20)]
    assert [r[0] for r in s1(q("running_top3"), "top3")] == [[1], [11, 1], [11, 8, 1]]
    assert s1(q("running_sum_state"), "vc_sum") == [(1,), (12,), (20,)]
    avgs = [r[0] for r in s1(q("running_average"), "vc_avg")]
    assert avgs[:2] == [1.0, 6.0] and abs(avgs[2] - 20 / 3) < 1e-12
    hist = [r[0] for r in s1(q("running_histogram"), "histogram")]
    assert hist == [{1: 1}, {1: 1, 11: 1}, {1: 1, 11: 1, 8: 1}]
    assert q("jump_alerts").where(F.col("sensor_id") == "s1").count() == 0
    # Other sensors pass through unchanged.
    assert [tuple(x) for x in q("rolling_sum").where("sensor_id = 's2'").select("ts", "vc_sum").collect()] == [(2, 2)]


def test_rolling_ties_take_earliest(spark, tmp_path):
    r = readings_rows([("a", 1, 5), ("a", 2, 5), ("a", 3, 4), ("a", 4, 4), ("a", 5, 9), ("a", 6, 9)])
    folder = write_tables(spark, tmp_path / "t", readings=r)
    lo = QUERIES["rolling_min_by"](spark, folder).orderBy("reading_id").select("by_reading_id").collect()
    hi = QUERIES["rolling_max_by"](spark, folder).orderBy("reading_id").select("by_reading_id").collect()
    assert [x[0] for x in lo] == [1, 1, 3, 3, 3, 3]
    assert [x[0] for x in hi] == [1, 1, 1, 1, 5, 5]


def test_jump_alerts_first_reading_and_exact_ten(spark, tmp_path):
    r = readings_rows([("a", 1, 11), ("a", 2, 21), ("a", 3, 32), ("b", 1, 10), ("b", 2, -2147483648)])
    out = run(spark, tmp_path, "jump_alerts", readings=r)
    got = sorted((x.reading_id, x.prev_vc) for x in out.collect())
    # 11 alerts against 0; 21 is exactly 10 above; 32 is 11 above; the int minimum does not overflow.
    assert got == [(1, 0), (3, 21), (5, 10)]


def test_jump_alerts_ttl_expiry(spark, tmp_path):
    rows = [(1, "a", 1, 5, at(0), "f"), (2, "a", 2, 20, at(4.999), "f"), (3, "a", 3, 35, at(9.999), "f"),
            (4, "a", 4, 50, at(12), "f")]
    out = run(spark, tmp_path, "jump_alerts_ttl", readings=rows)
    got = sorted((x.reading_id, x.prev_vc) for x in out.collect())
    # Row 2 sees 5 (under 5 s), row 3 sees expired state (exactly 5 s), row 4 sees 35.
    assert got == [(2, 5), (3, 0), (4, 35)]


def test_count_windows(spark, tmp_path):
    r = readings_rows([("s", i, i) for i in range(1, 8)])
    folder = write_tables(spark, tmp_path / "t", readings=r)
    sliding = QUERIES["count_window_sliding"](spark, folder).orderBy("row_no").collect()
    assert [x.vcs for x in sliding] == [[1, 2], [1, 2, 3, 4], [2, 3, 4, 5, 6]]
    tumbling = QUERIES["count_window_tumbling"](spark, folder).collect()
    assert [(x.window_no, x.vcs, x.last_reading_id, x.vc_sum) for x in tumbling] == [(0, [1, 2, 3, 4, 5], 5, 15)]


def test_late_trace(spark, tmp_path):
    arrivals = [1, 5, 10, 11, 8, 9, 13, 4, 14, 6, 18, 19, 2]
    r = readings_rows([("s1", t, 1) for t in arrivals])
    folder = write_tables(spark, tmp_path / "t", readings=r)
    status = {x.ts: x.status for x in QUERIES["late_data_output"](spark, folder).collect()}
    assert {t for t, s in status.items() if s == "late"} == {4, 6}
    assert {t for t, s in status.items() if s == "dropped"} == {2}
    revisions = QUERIES["allowed_lateness_revisions"](spark, folder)
    first = revisions.where("window_start = timestamp_seconds(0)").orderBy("emission_no").collect()
    assert [(x.emission_no, x.cnt) for x in first] == [(0, 4), (1, 5), (2, 6)]
    sums = {x.window_start.timestamp(): x.cnt for x in QUERIES["late_aware_window_sums"](spark, folder).collect()}
    assert sums == {0.0: 6, 10.0: 6}
    bounded = {x.window_start.timestamp(): x.cnt for x in QUERIES["bounded_watermark_windows"](spark, folder).collect()}
    assert bounded == {0.0: 4, 10.0: 6}


def test_window_and_interval_join(spark, tmp_path):
    left = [("p", 100), ("p", 104), ("q", 203), ("q", 209), ("r", 300)]
    right = [("p", 101, 5), ("p", 99, 6), ("q", 205, 7), ("q", 206, 8), ("s", 300, 9)]
    r = readings_rows([(k, t, 0) for k, t in left])
    f = [(100 + i, k, t, v, at(i), "f") for i, (k, t, v) in enumerate(right)]
    folder = write_tables(spark, tmp_path / "t", readings=r, flow_readings=f)
    win = {(x.sensor_id, x.ts, x.flow_ts) for x in QUERIES["window_join"](spark, folder).collect()}
    assert win == {("p", 100, 101), ("p", 104, 101), ("q", 209, 205), ("q", 209, 206)}
    interval = {(x.sensor_id, x.ts, x.flow_ts) for x in QUERIES["interval_join"](spark, folder).collect()}
    # From 4 seconds before a level reading to 2 seconds after it, across window bounds.
    assert interval == {("p", 100, 101), ("p", 100, 99), ("p", 104, 101), ("q", 203, 205), ("q", 209, 205), ("q", 209, 206)}


def test_source_progress_ends_at_a_checkpoint_that_an_arrival_meets(spark, tmp_path):
    # Feed a arrives at 10 s and exactly at the 300 s checkpoint, feed b only at that moment.
    rows = [(1, "s", 5, 1, at(10), "a"), (2, "s", 290, 1, at(300), "a"), (3, "s", 299, 1, at(300), "b")]
    folder = write_tables(spark, tmp_path / "t", readings=rows)
    found = QUERIES["source_progress"](spark, folder).collect()
    assert [(x.feed, x.checkpoint.timestamp(), x.feed_max_ts) for x in found] == [("a", at(300).timestamp(), 5)]


def test_word_count(spark, tmp_path):
    text = ["gate open at dawn", "gate shut", "water over the gate", "the bank holds"]
    rows = [("notes/a.txt", i + 1, at(0), line) for i, line in enumerate(text)]
    folder = write_tables(spark, tmp_path / "t", text_lines=rows)
    counts = {x.word: x.cnt for x in QUERIES["batch_word_count"](spark, folder).collect()}
    assert counts["gate"] == 3 and counts["the"] == 2 and counts["dawn"] == 1
    assert len(counts) == 10 and sum(counts.values()) == 13
    running = QUERIES["running_word_count"](spark, folder)
    assert running.count() == 13
    assert [x.cnt for x in running.where("word = 'gate'").orderBy("line_no", "pos").collect()] == [1, 2, 3]


def test_word_cutting_edge_cases(spark, tmp_path):
    # Made-up note lines covering empty, blank, padded and mixed whitespace lines.
    text = ["", "   ", " a", "a  b", "x y  ", "tab\tsep word", "cr\r", "Ulom ulom"]
    rows = [("notes/e.txt", i + 1, at(0), line) for i, line in enumerate(text)]
    folder = write_tables(spark, tmp_path / "t", text_lines=rows)
    occ = QUERIES["running_word_count"](spark, folder).orderBy("line_no", "pos").collect()
    by_line = {}
    for x in occ:
        by_line.setdefault(x.line_no, []).append(x.word)
    assert by_line[1] == [""]
    assert 2 not in by_line
    assert by_line[3] == ["", "a"]
    assert by_line[4] == ["a", "", "b"]
    assert by_line[5] == ["x", "y"]
    assert by_line[6] == ["tab\tsep", "word"]
    assert by_line[7] == ["cr\r"]
    assert by_line[8] == ["Ulom", "ulom"]


def test_native_sessions_agree_with_the_scan_sessions(spark, tables_dir):
    from tests.compare import spark_rows
    from tidewater.operators.windows import gap_sessions
    from tidewater.sources.tables import readings

    folder = str(tables_dir / "sf0.001")
    r = readings(spark, folder).where("sensor_id IS NOT NULL AND vc IS NOT NULL")
    assert spark_rows(gap_sessions(r, ["sensor_id"], "ingest_ts", 5)) == spark_rows(QUERIES["session_window"](spark, folder))
