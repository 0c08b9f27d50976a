-- Readings dropped from their 10 s window under a 3 s delay and 5 s of lateness.
WITH r AS (SELECT reading_id, sensor_id, ts, ingest_ts FROM readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
), m AS (SELECT *, max(ts) OVER (ORDER BY ingest_ts, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max, ts - ((ts % 10) + 10) % 10 AS ws FROM r)
SELECT reading_id, sensor_id, ts, make_timestamp(ws * 1000000) AS window_start, 'dropped' AS status
FROM m WHERE prev_max >= ws + 18
