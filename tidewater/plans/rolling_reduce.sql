-- Current ts with the running level sum.
SELECT reading_id, sensor_id, ts, sum(CAST(vc AS BIGINT)) OVER w AS vc_sum FROM readings WHERE sensor_id IS NOT NULL AND vc IS NOT NULL WINDOW w AS (PARTITION BY sensor_id ORDER BY ingest_ts, reading_id ROWS UNBOUNDED PRECEDING)
