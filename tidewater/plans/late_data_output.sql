-- Each reading as on_time, late or dropped for its 10 s window.
WITH r AS (SELECT reading_id, sensor_id, ts, vc, ingest_ts FROM readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
), m AS (SELECT *, max(ts) OVER (ORDER BY ingest_ts, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max, ts - ((ts % 10) + 10) % 10 AS ws FROM r)
SELECT reading_id, sensor_id, ts, make_timestamp((ws) * 1000000) AS window_start,
       CASE WHEN prev_max IS NULL THEN 'on_time' WHEN prev_max >= ws + 18 THEN 'dropped'
            WHEN prev_max >= ws + 13 THEN 'late' ELSE 'on_time' END AS status
FROM m
