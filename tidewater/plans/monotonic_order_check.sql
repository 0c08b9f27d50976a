-- Readings below the largest earlier event time.
WITH r AS (SELECT reading_id, sensor_id, ts, vc, ingest_ts FROM readings WHERE ts IS NOT NULL
), m AS (SELECT *, max(ts) OVER (ORDER BY ingest_ts, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max, ts - ((ts % 10) + 10) % 10 AS ws FROM r)
SELECT reading_id, sensor_id, ts, prev_max AS prev_max_ts, prev_max - ts AS behind_s FROM m WHERE ts < prev_max
