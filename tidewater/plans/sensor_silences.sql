-- Per sensor: readings, longest silence between arrivals, silences over 5 minutes.
WITH r AS (
  SELECT sensor_id, (epoch_us(ingest_ts) - epoch_us(lag(ingest_ts) OVER (PARTITION BY sensor_id ORDER BY ingest_ts, reading_id))) / 1000000.0 AS gap
  FROM readings WHERE sensor_id IS NOT NULL
)
SELECT sensor_id, count(*) AS readings, max(gap) AS longest_gap_s, count(CASE WHEN gap > 300 THEN 1 END) AS long_gaps
FROM r GROUP BY sensor_id
