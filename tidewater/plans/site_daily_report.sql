-- Levels per day in UTC+8 and site that the sensor had at the time; equal readings count once.
WITH r AS (
  SELECT DISTINCT sensor_id, ts, vc FROM readings
  WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL AND vc <> -1
    AND ts >= epoch(DATE '1971-01-01') AND ts < epoch(DATE '9999-01-01')
), t AS (
  SELECT *, lead(tagged_at) OVER (PARTITION BY sensor_id ORDER BY tagged_at, tag_id) AS until FROM sensor_tags WHERE tag IS NOT NULL
)
SELECT coalesce(trim(tag, ' '), '') AS site, DATE '1970-01-01' + ((ts + 28800) // 86400)::INTEGER AS day,
       count(DISTINCT r.sensor_id) AS sensors, count(*) AS cnt, min(vc) AS min_vc, avg(vc) AS mean_vc, max(vc) AS max_vc
FROM r LEFT JOIN t ON r.sensor_id = t.sensor_id AND r.ts * 1000000 >= epoch_us(tagged_at)
  AND (until IS NULL OR r.ts * 1000000 < epoch_us(until))
GROUP BY 1, 2
