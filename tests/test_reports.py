"""Reports over the tables, checked on small inputs worked out by hand. All rows are made up."""

import datetime as dt
from statistics import median

from tests.tables import at, readings_rows, write_tables
from tidewater.plans.forecast import CUT_OFF, level_forecast
from tidewater.plans.history import reading_history, reading_history_outputs
from tidewater.plans.notes import note_search_index
from tidewater.plans.windows import dynamic_gap_session, session_window


def test_history_merges_the_routes_and_repairs_names_and_times(spark, tmp_path):
    lines = [("a.txt", n, at(n), text) for n, text in enumerate(
        ["﻿WS_1,100,5", "ws-1,100,5", "ws-1,1700000000999,6", "broken", "ws-1,x,5"], 1)]
    record = (None, b" ws\xe2\x80\x901 ,100,5", "t", 0, 7, at(0), 0)
    tables = write_tables(
        spark, tmp_path / "in",
        readings=readings_rows([("ws-1", 100, 5), ("Ws-1", 100, 5), (None, 1, 1), ("ws-1", None, 1), ("ws-1", 10**11 - 1, 0)]),
        sensor_lines=lines, log_records=[record, record, (None, None, "t", 0, 8, at(0), 0)],
    )
    target = str(tmp_path / "history")
    got = {tuple(r) for r in reading_history(spark, tables, target).collect()}
    assert got == {("ws-1", 100, 5, 2, 2, 1), ("ws-1", 1_700_000_000, 6, 0, 1, 0), ("ws-1", 10**11 - 1, 0, 1, 0, 0)}
    assert {tuple(r) for r in spark.read.parquet(target).collect()} == got
    outs = reading_history_outputs(spark, tables)
    assert [outs[route].count() for route in ("gateway", "files", "log")] == [2, 2, 1]


def test_notes_are_indexed_once_by_composed_lower_case_terms(spark, tmp_path):
    first = ["Ulom, ulom!", "café x2"]
    notes = {"b.txt": (5, first), "a.txt": (9, first), "c.txt": (7, first[::-1]), "d.txt": (1, ["CAFÉ", "", "-"])}
    rows = [(name, n, at(when + n), text) for name, (when, lines) in notes.items() for n, text in enumerate(lines, 1)]
    got = {tuple(r) for r in note_search_index(spark, write_tables(spark, tmp_path, text_lines=rows)).collect()}
    assert got == {
        ("ulom", "b.txt", 2, 1, 2), ("café", "b.txt", 1, 2, 3), ("x2", "b.txt", 1, 2, 2),
        ("ulom", "c.txt", 2, 2, 2), ("café", "c.txt", 1, 1, 3), ("x2", "c.txt", 1, 1, 2),
        ("café", "d.txt", 1, 1, 3),
    }


def test_forecast_halves_the_error_of_a_plain_median(spark, tables_dir):
    tables = str(tables_dir / "sf0.01")
    rows = level_forecast(spark, tables).collect()
    expected = {(r.sensor_id, int(r.hour_start.replace(tzinfo=dt.timezone.utc).timestamp())): r.level_forecast for r in rows}
    assert len(expected) == len(rows) == 168 * len({s for s, _ in expected})
    assert None not in expected.values()
    levels = spark.read.parquet(f"{tables}/readings.parquet").where("sensor_id is not null and ts is not null and vc != -1").collect()
    seen: dict = {}
    for r in levels:
        if r.ingest_ts.replace(tzinfo=dt.timezone.utc).timestamp() < CUT_OFF:
            seen.setdefault(r.sensor_id, []).append(r.vc)
    plain = {s: median(v) for s, v in seen.items()}
    tested = [r for r in levels if r.sensor_id in plain and CUT_OFF <= r.ts < CUT_OFF + 7 * 86400]
    assert len(tested) >= 1000
    error = median(abs(r.vc - expected[r.sensor_id, r.ts - r.ts % 3600]) for r in tested)
    assert error <= median(abs(r.vc - plain[r.sensor_id]) for r in tested) / 2


def test_sessions_reach_over_hours_and_keep_a_gap_of_just_five_seconds(spark, tmp_path):
    seconds = [*range(3000, 7601, 5), 7601, 7607, 7700, 11000, 11005.001]
    rows = [(i, "s", 1, 1, at(s), "f") for i, s in enumerate(seconds)]
    got = session_window(spark, write_tables(spark, tmp_path, readings=rows)).orderBy("session_start").collect()
    assert [(r.session_start, r.session_end, r.cnt) for r in got] == [
        (at(3000), at(7606), 922), (at(7607), at(7612), 1), (at(7700), at(7705), 1), (at(11000), at(11005), 1),
        (at(11005.001), at(11010.001), 1),
    ]


def test_a_long_gap_holds_short_ones_in_its_session(spark, tmp_path):
    # (arrival, own gap in seconds): the first covers three hours with all that arrives in them.
    rows = [(i, "s", gap, 1, at(s), "f") for i, (s, gap) in enumerate(
        [(0, 10_800), (10, 1), (4000, 2), (4500, 1), (10_800, 5), (10_806, 1), (10_900, 1)])]
    got = dynamic_gap_session(spark, write_tables(spark, tmp_path, readings=rows)).orderBy("session_start").collect()
    assert [(r.session_start, r.session_end, r.cnt) for r in got] == [
        (at(0), at(10_805), 5), (at(10_806), at(10_807), 1), (at(10_900), at(10_901), 1)]
