-- Running mean level per sensor.
SELECT reading_id, sensor_id, CAST(sum(CAST(vc AS BIGINT)) OVER w AS DOUBLE) / count(*) OVER w AS vc_avg FROM readings WHERE sensor_id IS NOT NULL AND vc IS NOT NULL WINDOW w AS (PARTITION BY sensor_id ORDER BY ingest_ts, reading_id ROWS UNBOUNDED PRECEDING)
