-- Deliveries of each sensor per UTC day of arrival.
WITH r AS (
  SELECT *, CAST(ingest_ts AT TIME ZONE 'UTC' AS DATE) AS day,
         row_number() OVER (PARTITION BY sensor_id, ts, vc, feed ORDER BY ingest_ts, reading_id) > 1 AS again,
         CAST(epoch_us(ingest_ts) AS HUGEINT) - CAST(ts AS HUGEINT) * 1000000 AS delay
  FROM readings WHERE sensor_id IS NOT NULL
)
SELECT sensor_id, day, count(*) AS received, count(*) FILTER (again) AS redelivered, count(*) FILTER (vc IS NULL) AS missing,
       count(*) FILTER (vc = -1) AS faults, count(*) FILTER (ts = 0) AS clock_resets,
       count(DISTINCT date_trunc('hour', ingest_ts)) AS active_hours,
       CAST(sum(delay) FILTER (NOT again AND ts <> 0) AS DOUBLE) / count(delay) FILTER (NOT again AND ts <> 0) / 1000 AS mean_delay_ms,
       max(delay) FILTER (NOT again AND ts <> 0) / 1000 AS max_delay_ms
FROM r GROUP BY sensor_id, day
