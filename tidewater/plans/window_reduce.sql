-- Per sensor and 10 s window, the last-arrived row's ts and the level sum.
WITH r AS (SELECT *, ts - ((ts % 10) + 10) % 10 AS ws FROM readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL)
SELECT sensor_id, make_timestamp((ws) * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       first(ts ORDER BY ingest_ts DESC, reading_id DESC) AS ts, sum(CAST(vc AS BIGINT)) AS vc_sum
FROM r GROUP BY sensor_id, ws
