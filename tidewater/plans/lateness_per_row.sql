-- For every reading, the watermark left by earlier arrivals and whether it is behind.
WITH r AS (SELECT reading_id, sensor_id, ts, vc, ingest_ts FROM readings WHERE ts IS NOT NULL
), m AS (SELECT *, max(ts) OVER (ORDER BY ingest_ts, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max, ts - ((ts % 10) + 10) % 10 AS ws FROM r)
SELECT reading_id, prev_max AS prev_max_ts, prev_max * 1000 - 3001 AS watermark_ms,
       coalesce(ts * 1000 <= prev_max * 1000 - 3001, false) AS behind
FROM m
