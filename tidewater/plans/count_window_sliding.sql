-- Per sensor, at every second reading, the last five readings or fewer.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ingest_ts, reading_id) AS rn
  FROM readings WHERE sensor_id IS NOT NULL AND vc IS NOT NULL
)
SELECT a.sensor_id, CAST(a.rn AS BIGINT) AS row_no, a.reading_id AS last_reading_id,
       list(b.vc ORDER BY b.rn) AS vcs, sum(CAST(b.vc AS BIGINT)) AS vc_sum
FROM r a JOIN r b ON a.sensor_id = b.sensor_id AND b.rn BETWEEN a.rn - 4 AND a.rn
WHERE a.rn % 2 = 0
GROUP BY a.sensor_id, a.rn, a.reading_id
