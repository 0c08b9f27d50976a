-- Per sensor, sessions of covers [ingest_ts, ingest_ts + ts seconds) that overlap or touch.
WITH r AS (
  SELECT *, epoch_us(ingest_ts) AS su, epoch_us(ingest_ts) + ts * 1000000 AS eu FROM readings
  WHERE sensor_id IS NOT NULL AND vc IS NOT NULL AND ts > 0
), g AS (
  SELECT *, max(eu) OVER (PARTITION BY sensor_id ORDER BY su, reading_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM r
), s AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR su > reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY sensor_id ORDER BY su, reading_id ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT sensor_id, make_timestamp(min(su)) AS session_start, make_timestamp(max(eu)) AS session_end,
       count(*) AS cnt, sum(CAST(vc AS BIGINT)) AS vc_sum FROM s GROUP BY sensor_id, sid
