-- The three highest levels so far per sensor.
SELECT reading_id, sensor_id, list_slice(list_reverse_sort(list(vc) OVER w), 1, 3) AS top3 FROM readings WHERE sensor_id IS NOT NULL AND vc IS NOT NULL WINDOW w AS (PARTITION BY sensor_id ORDER BY ingest_ts, reading_id ROWS UNBOUNDED PRECEDING)
