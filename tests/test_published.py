"""Published updates, counters and windows over crashes and restarts. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.tables import SCHEMAS, at, readings_rows, write_tables
from tests.test_streaming import run_once
from tidewater.plans.sites import site_daily_report, site_report, update_site_report
from tidewater.plans.series import sound_readings
from tidewater.plans.timers import shard_record_counter
from tidewater.plans.toplevels import line_stream_top_levels
from tidewater.sinks import published as sink
from tidewater.sources.tables import sensor_lines, sensor_tags
from tidewater.streaming import jobs, marked, state
from tidewater.streaming.sources import table_stream


def lines_of(spark, folder):
    return spark.readStream.schema(SCHEMAS["sensor_lines"]).parquet(str(folder))


@pytest.mark.parametrize("before", [True, False])
def test_a_crash_around_publishing_leaves_each_line_once(spark, tmp_path, monkeypatch, before):
    rows = [("a.txt", i, at(i), text) for i, text in enumerate(["a,1,2", "a,1,2", "", "é"])]
    spark.createDataFrame(rows, SCHEMAS["sensor_lines"]).write.parquet(str(tmp_path / "in"))
    reveal = sink.reveal

    def crash(*args):
        if not before:
            reveal(*args)
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(sink, "reveal", crash)
    topic, ckpt = str(tmp_path / "topic"), str(tmp_path / "ckpt")
    with pytest.raises(Exception, match="made up for the test"):
        jobs.start_value_export(lines_of(spark, tmp_path / "in"), "t", topic, ckpt, available_now=True).awaitTermination(120)
    seen = sink.published(spark, topic, "records")
    assert (seen.count() if seen else 0) == (0 if before else 4)
    monkeypatch.setattr(sink, "reveal", reveal)
    run_once(jobs.start_value_export(lines_of(spark, tmp_path / "in"), "t", topic, ckpt, available_now=True))
    found = sink.published(spark, topic, "records").select("topic", "key", F.decode("value", "UTF-8")).collect()
    assert sorted(tuple(r) for r in found) == sorted(("t", None, text) for *_, text in rows)


def test_site_report_is_the_same_however_readings_are_split(spark, tables_dir, tmp_path):
    tables, path = str(tables_dir / "sf0.001"), str(tmp_path / "report")
    rows, tags = sound_readings(spark, tables), sensor_tags(spark, tables)
    for update in (0, 1, 2, 1):
        update_site_report(rows.where(F.pmod("reading_id", F.lit(3)) == update), tags, path, update)
    update_site_report(rows.limit(50), tags, path, 3)
    assert spark_rows(site_report(spark, path)) == spark_rows(site_daily_report(spark, tables))


def test_shard_counts_go_on_with_another_number_of_partitions(spark, tmp_path):
    rows = [r for f in ("f1", "f2", "f3") for r in readings_rows([("s", i, i) for i in range(40)], start_id=100 * int(f[1]), feed=f)]
    rows.sort(key=lambda r: (r[4], r[0]))
    source, whole = tmp_path / "in", write_tables(spark, tmp_path / "whole", readings=rows)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    try:
        for part, partitions in ((rows[:70], 4), (rows[70:], 8)):
            spark.createDataFrame(part, SCHEMAS["readings"]).coalesce(1).write.mode("append").parquet(str(source))
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            earlier = state.stored_shard_counts(spark, str(tmp_path / "ckpt4")) if partitions == 8 else None
            counts = state.shard_counts_stream(table_stream(spark, str(source), spark.read.parquet(str(source)).schema), earlier)
            out, ckpt = str(tmp_path / f"out{partitions}"), str(tmp_path / f"ckpt{partitions}")
            run_once(counts.writeStream.option("checkpointLocation", ckpt).trigger(availableNow=True).format("parquet").start(out))
            found.append(spark.read.parquet(out))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert found[0].count() == 70
    assert spark_rows(found[0].union(found[1]).select("reading_id", "feed", "n")) == spark_rows(shard_record_counter(spark, whole))


@pytest.mark.parametrize("batches", [1, 4])
def test_windows_from_lines_are_written_once_and_equal_the_stored_table(spark, tables_dir, tmp_path, batches):
    tables, source = str(tables_dir / "sf0.001"), str(tmp_path / "in")
    lines = sensor_lines(spark, tables).orderBy("arrived_at", "file_name", "line_no").collect()
    share = -(-len(lines) // batches)
    paths = [str(tmp_path / n) for n in ("out", "bad", "state", "ckpt")]
    for start in range(0, len(lines), share):
        spark.createDataFrame(lines[start : start + share], SCHEMAS["sensor_lines"]).coalesce(1).write.mode("append").parquet(source)
        run_once(marked.start_line_top_levels(lines_of(spark, source), *paths, available_now=True))
    written = spark.read.parquet(paths[0]).drop("batch_id")
    left = marked.open_top_levels(spark, paths[2])
    assert written.count() > 100 and written.join(left, ["window_start", "rnk"]).count() == 0
    assert spark_rows(written.union(left)) == spark_rows(line_stream_top_levels(spark, tables))
