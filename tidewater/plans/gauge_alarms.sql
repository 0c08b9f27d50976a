-- Alarms that rise above a level 95 % of the first week's readings don't exceed, and end at the level for 75 %.
WITH r AS (
  SELECT * FROM readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL AND vc <> -1 AND ts <> 0
), u AS (
  SELECT sensor_id, vc, count(*) OVER (PARTITION BY sensor_id ORDER BY vc) AS upto, count(*) OVER (PARTITION BY sensor_id) AS n
  FROM r WHERE ts < 1773014400
), l AS (
  SELECT sensor_id, min(vc) FILTER (upto * 100 >= n * 95) AS on_level, min(vc) FILTER (upto * 100 >= n * 75) AS off_level
  FROM u GROUP BY sensor_id
), e AS (
  SELECT r.*, on_level, off_level, row_number() OVER w AS place,
         CASE WHEN vc > on_level THEN 1 WHEN vc <= off_level THEN 0 END AS mark
  FROM r JOIN l USING (sensor_id) WHERE ts >= 1773014400
  WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, ingest_ts, reading_id)
), s AS (
  SELECT *, coalesce(last_value(mark IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY place), 0) AS state FROM e
), c AS (
  SELECT *, count(*) FILTER (state = 0) OVER (PARTITION BY sensor_id ORDER BY place) AS calm,
         lead(ts) OVER (PARTITION BY sensor_id ORDER BY place) AS next_ts
  FROM s
)
SELECT sensor_id, on_level, off_level, arg_min(reading_id, place) AS first_reading_id, arg_min(ts, place) AS raised_ts,
       last(next_ts ORDER BY place) AS cleared_ts, count(*) AS cnt, max(vc) AS peak_vc
FROM c WHERE state = 1 GROUP BY sensor_id, on_level, off_level, calm
