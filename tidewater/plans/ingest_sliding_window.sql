-- Per sensor, 10 s arrival-time windows sliding by 2 s.
WITH r AS (
  SELECT *, (epoch_us(ingest_ts) // 2000000) * 2000000 - unnest([0, 1, 2, 3, 4]) * 2000000 AS wus FROM readings
  WHERE sensor_id IS NOT NULL AND vc IS NOT NULL
)
SELECT sensor_id, make_timestamp(wus) AS window_start, make_timestamp(wus + 10000000) AS window_end,
       count(*) AS cnt, sum(CAST(vc AS BIGINT)) AS vc_sum FROM r GROUP BY sensor_id, wus
