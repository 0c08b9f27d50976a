"""Small made-up tables with the platform's schemas, written as Parquet for a test."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

SCHEMAS = {
    "readings": "reading_id bigint, sensor_id string, ts bigint, vc int, ingest_ts timestamp, feed string",
    "flow_readings": "flow_id bigint, sensor_id string, ts bigint, flow int, ingest_ts timestamp, feed string",
    "sensor_lines": "file_name string, line_no int, arrived_at timestamp, line string",
    "log_records": "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    "threshold_updates": "update_id bigint, sent_at timestamp, value string",
    "sensor_tags": "tag_id bigint, sensor_id string, tag string, tagged_at timestamp",
    "text_lines": "file_name string, line_no int, arrived_at timestamp, line string",
}

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    """An arrival instant ``seconds`` after the start of the test day."""
    return T0 + dt.timedelta(seconds=seconds)


def write_tables(spark, folder: Path, **tables) -> str:
    """Write each given table (a list of tuples) and empty frames for the rest."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def readings_rows(triples, start_id: int = 1, feed: str = "gw-000-a", spacing: float = 1.0):
    """Readings from (sensor_id, ts, vc) triples, arriving in list order ``spacing`` apart."""
    return [
        (start_id + i, s, ts, vc, at(i * spacing), feed) for i, (s, ts, vc) in enumerate(triples)
    ]
