-- The histogram of levels so far per sensor.
SELECT reading_id, sensor_id, histogram(vc) OVER w AS histogram FROM readings WHERE sensor_id IS NOT NULL AND vc IS NOT NULL WINDOW w AS (PARTITION BY sensor_id ORDER BY ingest_ts, reading_id ROWS UNBOUNDED PRECEDING)
