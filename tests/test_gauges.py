"""Alarms, series, quantiles and unusual levels against plain versions. All rows are made up."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.tables import at, readings_rows, write_tables
from tidewater.operators.machines import run_machine
from tidewater.plans.flows import flow_volume_daily
from tidewater.plans.gauges import FIRST_ALARMS, gauge_alarms
from tidewater.plans.quantiles import hourly_summaries, merged_quantiles
from tidewater.plans.series import level_series, unusual_levels
from tidewater.plans.toplevels import line_stream_top_levels


@pytest.mark.parametrize("buckets", [1, 7])
def test_any_small_machine_equals_a_sequential_pass(spark, buckets):
    rng = random.Random(buckets)
    # Sensor "hot" has most rows, so that its states cross several ranges.
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), i, [rng.randrange(3) for _ in range(3)]) for i in range(900)]
    frame = spark.createDataFrame(rows, "s string, i int, m array<int>").repartition(5)
    got = {r.i: (r.state, r.changed, r.turn) for r in run_machine(frame, ["s"], ["i"], F.col("m"), start=2, buckets=buckets).collect()}
    states, turns, want = defaultdict(lambda: 2), defaultdict(int), {}
    for s, i, m in rows:
        changed = m[states[s]] != states[s]
        states[s] = m[states[s]]
        turns[s] += changed
        want[i] = (states[s], changed, turns[s])
    assert got == want


def test_alarms_stay_on_until_the_level_has_clearly_fallen(spark, tmp_path):
    first_week = [("a", FIRST_ALARMS - 100 + i, i + 1) for i in range(20)]
    later = [19, 20, 16, 30, 15, 18, 20, 20, 7, 25]
    rows = readings_rows([*first_week, *(("a", FIRST_ALARMS + i, vc) for i, vc in enumerate(later)), ("new", FIRST_ALARMS, 99)])
    tables = write_tables(spark, tmp_path, readings=rows)
    t = FIRST_ALARMS
    assert {tuple(r) for r in gauge_alarms(spark, tables).collect()} == {
        ("a", 19, 15, 22, t + 1, t + 4, 3, 30), ("a", 19, 15, 27, t + 6, t + 8, 2, 20), ("a", 19, 15, 30, t + 9, None, 1, 25)}

    def two_stages():
        """A caller's own rule: above 19 warns (1), a second time in a row alarms (2), else it is over."""
        high = F.col("vc") > 19
        return F.array(*(F.when(high, then).otherwise(0) for then in (1, 2, 2)))

    own = sorted((r.raised_ts - t, r.cnt) for r in gauge_alarms(spark, tables, two_stages).collect())
    assert own == [(1, 1), (3, 1), (6, 1), (7, 1), (9, 1)]


def test_series_follows_the_line_and_leaves_long_gaps_open(spark, tmp_path):
    rows = readings_rows([("a", 900_000_000, 10), ("a", 900_000_000, 12), ("a", 900_001_800, 18), ("a", 900_023_401, 9), ("a", 900_023_500, 9), ("b", 1, 5)])
    got = {(r.sensor_id, int(r.slot.replace(tzinfo=dt.timezone.utc).timestamp())): r.level for r in level_series(spark, write_tables(spark, tmp_path, readings=rows)).collect()}
    assert got == {("a", 900_000_000): 12.0, ("a", 900_000_900): 15.0, ("a", 900_001_800): 18.0}


def test_flow_holds_for_six_hours_and_is_split_at_local_midnight(spark, tmp_path):
    midnight = 900_000_000 // 86400 * 86400 + 16 * 3600
    flows = [(1, "m", midnight - 60, 30, at(0), "f"), (2, "m", midnight + 60, 6, at(1), "f"), (3, "m", midnight + 60, 60, at(2), "f"), (4, None, 1, 1, at(3), "f")]
    got = sorted(tuple(r)[2:] for r in flow_volume_daily(spark, write_tables(spark, tmp_path, flow_readings=flows)).collect())
    assert got == [(30.0, 60, 30), (30.0 + 6 * 60 * 60, 6 * 3600 + 60, 60)]


def test_merged_sketches_stay_within_their_error(spark):
    rng = random.Random(7)
    levels = [int(rng.gauss(50, 12)) if i % 50 else 10**9 for i in range(60_000)]
    frame = spark.createDataFrame([("hot", i * 7, vc) for i, vc in enumerate(levels)], "sensor_id string, ts long, vc int")
    stored = hourly_summaries(frame).repartition(6).cache()
    for parts in (stored, stored.orderBy(F.rand(1))):
        row = merged_quantiles(parts, F.lit(0).alias("period")).first()
        assert (row.cnt, row.min_vc, row.max_vc) == (len(levels), min(levels), max(levels))
        for share, q in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert sum(v < q for v in levels) / len(levels) <= share + 0.01
            assert sum(v <= q for v in levels) / len(levels) >= share - 0.01


def test_raised_levels_are_found_and_others_left_alone(spark, tables_dir, tmp_path):
    rows = spark.read.parquet(str(tables_dir / "sf0.01" / "readings.parquet")).where("sensor_id is not null and ts != 0 and vc between 0 and 1000000")
    raised = F.pmod(F.xxhash64("reading_id"), F.lit(100)) == 0
    rows.withColumn("vc", F.when(raised, F.col("vc") + 20).otherwise(F.col("vc"))).write.parquet(str(tmp_path / "readings.parquet"))
    found = unusual_levels(spark, str(tmp_path)).select("reading_id", F.lit(1).alias("found"))
    many = rows.groupBy("sensor_id").count().where("count >= 100")
    shares = rows.join(many, "sensor_id").join(found, "reading_id", "left").groupBy(raised.alias("raised")).agg(F.count("found") / F.count("*"))
    share = dict(shares.collect())
    assert share[True] >= 0.9 and share[False] <= 0.03


def test_lines_in_milliseconds_or_beyond_the_calendar_do_not_move_the_mark(spark, tmp_path):
    texts = ["a,100,5", "a,1700000000999,6", f"a,{3 * 10**14},7", "a,1700000001,6", "a,1700000002,5", "a,-62135596800,1"]
    lines = [("f", i, at(i), text) for i, text in enumerate(texts)]
    got = {(int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.rnk, r.vc, r.cnt) for r in line_stream_top_levels(spark, write_tables(spark, tmp_path, sensor_lines=lines)).where("year(window_start) < 3000").collect()}
    t = 1_700_000_000
    assert got == {(95, 1, 5, 1), (100, 1, 5, 1), (t - 5, 1, 6, 2), (t - 5, 2, 5, 1), (t, 1, 6, 2), (t, 2, 5, 1)}
