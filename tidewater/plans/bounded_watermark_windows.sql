-- Per-sensor 10 s windows counting rows before the 3 s watermark passed their end.
WITH r AS (SELECT reading_id, sensor_id, ts, vc, ingest_ts FROM readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL
), m AS (SELECT *, max(ts) OVER (ORDER BY ingest_ts, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max, ts - ((ts % 10) + 10) % 10 AS ws FROM r)
SELECT sensor_id, make_timestamp((ws) * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       count(*) AS cnt, sum(CAST(vc AS BIGINT)) AS vc_sum
FROM m WHERE prev_max IS NULL OR prev_max < ws + 13 GROUP BY sensor_id, ws
