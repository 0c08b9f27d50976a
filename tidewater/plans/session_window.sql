-- Per sensor, arrival sessions split by gaps of more than 5 s.
WITH r AS (SELECT * FROM readings WHERE sensor_id IS NOT NULL AND vc IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(ingest_ts) OVER w IS NULL
                   OR epoch_us(ingest_ts) - epoch_us(lag(ingest_ts) OVER w) > 5000000 THEN 1 ELSE 0 END AS opens
  FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY ingest_ts, reading_id)
), s AS (
  SELECT *, sum(opens) OVER (PARTITION BY sensor_id ORDER BY ingest_ts, reading_id ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT sensor_id, min(ingest_ts) AS session_start, max(ingest_ts) + INTERVAL 5 SECOND AS session_end,
       count(*) AS cnt, sum(CAST(vc AS BIGINT)) AS vc_sum FROM s GROUP BY sensor_id, sid
