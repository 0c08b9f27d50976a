-- Level jumps of more than 10 from the sensor's previous reading (0 before the first).
WITH r AS (SELECT * FROM readings WHERE sensor_id IS NOT NULL AND vc IS NOT NULL
), l AS (
  SELECT *, coalesce(lag(vc) OVER (PARTITION BY sensor_id ORDER BY ingest_ts, reading_id), 0) AS prev_vc FROM r
)
SELECT reading_id, sensor_id, ts, vc, CAST(prev_vc AS INTEGER) AS prev_vc
FROM l WHERE abs(CAST(vc AS BIGINT) - prev_vc) > 10
