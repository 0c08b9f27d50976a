-- Window firings with on-time rows, then one revision per late row.
WITH r AS (SELECT reading_id, sensor_id, ts, vc, ingest_ts FROM readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL
), m AS (SELECT *, max(ts) OVER (ORDER BY ingest_ts, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max, ts - ((ts % 10) + 10) % 10 AS ws FROM r), c AS (
  SELECT *, CASE WHEN prev_max IS NULL OR prev_max < ws + 13 THEN 'on' WHEN prev_max < ws + 18 THEN 'late'
                 ELSE 'drop' END AS st FROM m
), ont AS (
  SELECT sensor_id, ws, count(*) AS c0, sum(CAST(vc AS BIGINT)) AS s0 FROM c WHERE st = 'on' GROUP BY sensor_id, ws
), lt AS (
  SELECT sensor_id, ws,
         row_number() OVER w AS k, sum(CAST(vc AS BIGINT)) OVER w AS ks
  FROM c WHERE st = 'late'
  WINDOW w AS (PARTITION BY sensor_id, ws ORDER BY ingest_ts, reading_id ROWS UNBOUNDED PRECEDING)
)
SELECT sensor_id, make_timestamp((ws) * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       0 AS emission_no, c0 AS cnt, s0 AS vc_sum FROM ont
UNION ALL
SELECT lt.sensor_id, make_timestamp((lt.ws) * 1000000), make_timestamp((lt.ws + 10) * 1000000), CAST(k AS INTEGER),
       coalesce(c0, 0) + k, coalesce(s0, 0) + ks
FROM lt LEFT JOIN ont USING (sensor_id, ws)
