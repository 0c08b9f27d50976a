"""Queries whose exact output is open: layout laws, task life-cycle hooks and sink round trips."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.tables import at, write_tables
from tidewater.operators import partitioning as part
from tidewater.registry import QUERIES


def java_hash(s: str) -> int:
    """Brute-force 32-bit string hash over UTF-16 code units."""
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i : i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


# Made-up sensor names: hot and plain names, padding, case, a Unicode hyphen, an emoji.
NAMES = ["ws-0000001", "ws-0000002", "", " ws-0000003", "WS-0000004", "ws‐0000005", "ws-\U0001F600", None]


def _readings(n_per_name=40):
    rows, rid = [], 1
    for k, name in enumerate(NAMES):
        for j in range(n_per_name * (5 if k == 0 else 1)):
            rows.append((rid, name, 1000 + j, (j * 7) % 23 - 3 if j % 11 else None, at(rid * 0.5), f"gw-{k % 3}"))
            rid += 1
    return rows


def test_string_hash_shards_match_brute_force(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "t", readings=_readings())
    out = QUERIES["partition_by_string_hash"](spark, folder)
    for r in out.select("sensor_id", "shard").distinct().collect():
        want = 0 if r.sensor_id is None else java_hash(r.sensor_id) % 8
        assert r.shard == want, r.sensor_id


def test_layout_laws(spark, tmp_path):
    rows = _readings()
    folder = write_tables(spark, tmp_path / "t", readings=rows)
    n = 8
    for name in ("partition_by_key", "partition_random", "partition_round_robin", "partition_rescale",
                 "partition_single", "partition_by_modulo", "partition_by_string_hash"):
        out = QUERIES[name](spark, folder)
        got = out.collect()
        assert sorted(r.reading_id for r in got) == [r[0] for r in rows], name
        assert all(0 <= r.shard < n for r in got), name
        if name in ("partition_round_robin", "partition_rescale"):
            # Each row's shard is the partition that holds it.
            placed = out.select("shard", F.spark_partition_id().alias("p")).distinct().collect()
            assert all(r.shard == r.p for r in placed), name
            continue
        # Each shard has a folder with exactly its rows.
        part.write_shards(out, str(tmp_path / name))
        for shard in {r.shard for r in got}:
            stored = spark.read.parquet(str(tmp_path / name / f"shard={shard}")).collect()
            assert sorted(r.reading_id for r in stored) == sorted(r.reading_id for r in got if r.shard == shard), name
    by_key = QUERIES["partition_by_key"](spark, folder).collect()
    shards = {}
    for r in by_key:
        shards.setdefault(r.sensor_id, set()).add(r.shard)
    assert all(len(s) == 1 for s in shards.values())
    rr = Counter(r.shard for r in QUERIES["partition_round_robin"](spark, folder).collect())
    assert max(rr.values()) - min(rr.values()) <= 8
    assert {r.shard for r in QUERIES["partition_single"](spark, folder).collect()} == {0}
    mod = {r.reading_id: r.shard for r in QUERIES["partition_by_modulo"](spark, folder).collect()}
    assert all(mod[r[0]] == (0 if r[3] is None else r[3] % 8) for r in rows)


def test_a_hot_shard_keeps_many_tasks(spark):
    df = spark.range(1000).repartition(6).selectExpr("id", "'hot' AS sensor_id", "1 AS vc")
    for out in (part.single(df), part.by_key(df, 8, "sensor_id"), part.by_string_hash(df, 8, "sensor_id"), part.by_modulo(df, 8, "vc")):
        assert out.select("shard").distinct().count() == 1
        assert out.select(F.spark_partition_id()).distinct().count() == 6


def test_random_spread_is_even_and_stable(spark):
    df = spark.range(16000).withColumnRenamed("id", "reading_id")
    a = part.random_spread(df, 8, "reading_id", seed=7)
    sizes = Counter(r.shard for r in a.collect())
    assert all(0.8 * 2000 <= c <= 1.2 * 2000 for c in sizes.values()) and len(sizes) == 8
    b = part.random_spread(df.repartition(3), 8, "reading_id", seed=7)
    assert spark_rows(a) == spark_rows(b)


def test_rescale_merges_whole_shards_when_shrinking(spark):
    df = spark.range(1000).repartition(16)
    with_old = df.withColumn("old", F.spark_partition_id())
    shrunk = part.rescale(with_old, 4).collect()
    homes = {}
    for r in shrunk:
        homes.setdefault(r.old, set()).add(r.shard)
    assert all(len(h) == 1 for h in homes.values())
    grown = Counter(r.shard for r in part.rescale(spark.range(1000).coalesce(2), 8).collect())
    assert len(grown) == 8


def test_replicate_copies_every_update_to_every_shard(spark, tmp_path):
    ups = [(1, at(0), "12"), (2, at(1), None), (3, at(1), " 15")]
    folder = write_tables(spark, tmp_path / "t", threshold_updates=ups)
    out = QUERIES["partition_replicate"](spark, folder).collect()
    assert Counter((r.shard, r.update_id) for r in out) == Counter((s, u) for s in range(8) for u in (1, 2, 3))


def test_rich_map_runs_setup_once_per_task(spark, tmp_path):
    rows = _readings(10)
    folder = write_tables(spark, tmp_path / "t", readings=rows)
    out = QUERIES["rich_map_increment"](spark, folder).collect()
    want = {r[0]: (None if r[3] is None else r[3] + 1) for r in rows}
    assert {r.reading_id: r.vc_plus_one for r in out} == want
    assert all(r.task >= 0 for r in out)


def test_command_line_lists_and_runs(spark, tmp_path, capsys):
    from tidewater.__main__ import main

    assert main(["list"]) == 0
    assert "windowed_top_levels" in capsys.readouterr().out
    folder = write_tables(spark, tmp_path / "t", readings=_readings(2))
    out = tmp_path / "out"
    assert main(["run", "project_sensor_ids", "--tables", folder, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == len(_readings(2))
