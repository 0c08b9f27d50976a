-- Across all sensors, rows, level sum and distinct sensors per 10 s window.
WITH r AS (SELECT *, ts - ((ts % 10) + 10) % 10 AS ws FROM readings WHERE ts IS NOT NULL AND vc IS NOT NULL)
SELECT make_timestamp((ws) * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end, count(*) AS cnt,
       sum(CAST(vc AS BIGINT)) AS vc_sum, count(DISTINCT sensor_id) AS sensors FROM r GROUP BY ws
