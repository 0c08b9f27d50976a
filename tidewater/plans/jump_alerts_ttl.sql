-- Jump alerts where the previous level expires 5 s of arrival time after its write.
WITH r AS (SELECT * FROM readings WHERE sensor_id IS NOT NULL AND vc IS NOT NULL
), l AS (
  SELECT *, lag(vc) OVER w AS pv, lag(ingest_ts) OVER w AS pat FROM r
  WINDOW w AS (PARTITION BY sensor_id ORDER BY ingest_ts, reading_id)
), p AS (
  SELECT *, CASE WHEN pat IS NOT NULL AND epoch_us(ingest_ts) - epoch_us(pat) < 5000000 THEN pv ELSE 0 END AS prev_vc
  FROM l
)
SELECT reading_id, sensor_id, ts, vc, CAST(prev_vc AS INTEGER) AS prev_vc
FROM p WHERE abs(CAST(vc AS BIGINT) - prev_vc) > 10
