-- Running count, sum and maximum per sensor at every 100th reading.
WITH s AS (
  SELECT sensor_id, reading_id, count(*) OVER w AS cnt, sum(CAST(vc AS BIGINT)) OVER w AS vc_sum,
         max(vc) OVER w AS vc_max FROM readings WHERE sensor_id IS NOT NULL AND vc IS NOT NULL WINDOW w AS (PARTITION BY sensor_id ORDER BY ingest_ts, reading_id ROWS UNBOUNDED PRECEDING)
)
SELECT * FROM s WHERE cnt % 100 = 0
