-- Per sensor, full groups of five readings in arrival order.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ingest_ts, reading_id) AS rn
  FROM readings WHERE sensor_id IS NOT NULL AND vc IS NOT NULL
), g AS (SELECT *, (rn - 1) // 5 AS wn FROM r)
SELECT sensor_id, CAST(wn AS BIGINT) AS window_no, arg_max(reading_id, rn) AS last_reading_id,
       list(vc ORDER BY rn) AS vcs, sum(CAST(vc AS BIGINT)) AS vc_sum
FROM g GROUP BY sensor_id, wn HAVING count(*) = 5
