-- Running maximum level per sensor, ts from its first reading.
SELECT reading_id, sensor_id, first_value(ts) OVER w AS ts, max(vc) OVER w AS vc_max FROM readings WHERE sensor_id IS NOT NULL AND vc IS NOT NULL WINDOW w AS (PARTITION BY sensor_id ORDER BY ingest_ts, reading_id ROWS UNBOUNDED PRECEDING)
