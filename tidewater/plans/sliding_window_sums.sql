-- Per sensor, 10 s event-time windows sliding by 5 s.
WITH r AS (
  SELECT *, unnest([ts - ((ts % 5) + 5) % 5 - 5, ts - ((ts % 5) + 5) % 5]) AS ws
  FROM readings WHERE sensor_id IS NOT NULL AND vc IS NOT NULL AND ts IS NOT NULL
)
SELECT sensor_id, make_timestamp((ws) * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       sum(CAST(vc AS BIGINT)) AS vc_sum, count(*) AS cnt FROM r GROUP BY sensor_id, ws
