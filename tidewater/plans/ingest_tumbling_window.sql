-- Per sensor, 10 s arrival-time windows.
WITH r AS (
  SELECT *, epoch_us(ingest_ts) - epoch_us(ingest_ts) % 10000000 AS wus FROM readings
  WHERE sensor_id IS NOT NULL AND vc IS NOT NULL
)
SELECT sensor_id, make_timestamp(wus) AS window_start, make_timestamp(wus + 10000000) AS window_end,
       sum(CAST(vc AS BIGINT)) AS vc_sum, count(*) AS cnt FROM r GROUP BY sensor_id, wus
