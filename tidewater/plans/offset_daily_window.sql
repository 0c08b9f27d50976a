-- Per sensor, arrival days starting 16:00 UTC.
WITH r AS (
  SELECT *, ((epoch_us(ingest_ts) + 28800000000) // 86400000000) * 86400000000 - 28800000000 AS wus FROM readings
  WHERE sensor_id IS NOT NULL AND vc IS NOT NULL
)
SELECT sensor_id, make_timestamp(wus) AS window_start, make_timestamp(wus + 86400000000) AS window_end,
       count(*) AS cnt, sum(CAST(vc AS BIGINT)) AS vc_sum FROM r GROUP BY sensor_id, wus
