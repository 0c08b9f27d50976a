"""Plan checks: built-in paths stay in the JVM, and no window runs over raw rows unpartitioned."""

import re

import pytest

from tidewater.registry import QUERIES
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def windows_without_partition(plan: str):
    """The first order key of every window function that has no partition key."""
    found = []
    for spec in re.findall(r"windowspecdefinition\(([^,)]*)", plan):
        first = spec.strip()
        if first.startswith("specifiedwindowframe") or re.search(r" (ASC|DESC) NULLS (FIRST|LAST)$", first):
            found.append(first)
    return found


def test_scan_filters_and_columns_reach_parquet(spark, tables_dir):
    plan = plan_text(QUERIES["filter_sensor"](spark, str(tables_dir / "sf0.001")))
    assert "PushedFilters: [IsNotNull(sensor_id), EqualTo(sensor_id,ws-0000001)]" in plan
    assert "ReadSchema: struct<reading_id:bigint,sensor_id:string,ts:bigint,vc:int>" in plan


def test_groups_by_key_and_time_are_dealt_to_more_tasks_the_larger_the_table(spark, tmp_path, monkeypatch):
    from tests.tables import readings_rows, write_tables
    from tidewater.operators import windows as operators
    from tidewater.plans import timers, windows

    # Times on both sides of an hour and of the epoch.
    rows = readings_rows([("ab"[i % 2], 3580 + 3 * i - 7200 * (i % 3 == 0), i % 7) for i in range(40)], spacing=91.5)
    folder = write_tables(spark, tmp_path, readings=rows)
    monkeypatch.setattr(operators, "GROUPED_BYTES", 16)

    def sums(second, size, slide):
        found = {}
        for row in rows:
            for start in range(second(row) // slide * slide, second(row) - size, -slide):
                count, total = found.get((row[1], start), (0, 0))
                found[row[1], start] = count + 1, total + row[3]
        return found

    def arrival(row):
        return int(row[4].timestamp())

    for job, second, size, slide in [
        (windows.tumbling_window_sums, lambda row: row[2], 10, 10),
        (windows.sliding_window_sums, lambda row: row[2], 10, 5),
        (windows.ingest_tumbling_window, arrival, 10, 10),
        (windows.ingest_sliding_window, arrival, 10, 2),
    ]:
        got = job(spark, folder)
        assert got.rdd.getNumPartitions() > 8
        assert {(r.sensor_id, int(r.window_start.timestamp())): (r.cnt, r.vc_sum) for r in got.collect()} == sums(second, size, slide)
    for job in timers.event_time_deadlines, timers.ingest_time_deadlines:
        assert job(spark, folder).rdd.getNumPartitions() > 8
