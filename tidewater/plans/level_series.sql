-- One level per sensor and quarter hour, on the line between readings at most six hours apart.
WITH r AS (
  SELECT sensor_id, ts, arg_max(vc, (ingest_ts, reading_id)) AS vc FROM readings
  WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL AND vc <> -1
    AND ts >= epoch(DATE '1971-01-01') AND ts < epoch(DATE '9999-01-01')
  GROUP BY sensor_id, ts
), p AS (
  SELECT *, lag(ts) OVER w AS t0, lag(vc) OVER w AS v0 FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY ts)
), s AS (
  SELECT *, unnest(CASE WHEN ts - t0 <= 21600 THEN range((t0 // 900 + 1) * 900, ts + 1, 900)
                        WHEN ts % 900 = 0 THEN [ts] ELSE [] END) AS slot
  FROM p
)
SELECT sensor_id, make_timestamp(slot * 1000000) AS slot,
       CASE WHEN slot = ts THEN vc::DOUBLE ELSE v0 + (vc::DOUBLE - v0) * (slot - t0) / (ts - t0) END AS level
FROM s
