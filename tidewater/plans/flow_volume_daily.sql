-- Litres per meter and day in UTC+8; a flow holds until the next row, for six hours at most.
WITH r AS (
  SELECT sensor_id, ts, arg_max(flow, (ingest_ts, flow_id)) AS flow FROM flow_readings
  WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND flow IS NOT NULL AND flow <> -1
    AND ts >= epoch(DATE '1971-01-01') AND ts < epoch(DATE '9999-01-01')
  GROUP BY sensor_id, ts
), h AS (
  SELECT *, least(coalesce(lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts), ts + 21600), ts + 21600) AS stop FROM r
), d AS (
  SELECT *, unnest(range((ts + 28800) // 86400, (stop + 28799) // 86400 + 1)) AS day FROM h
), p AS (
  SELECT *, least(stop, (day + 1) * 86400 - 28800) - greatest(ts, day * 86400 - 28800) AS held FROM d
)
SELECT sensor_id, DATE '1970-01-01' + day::INTEGER AS day, sum(flow * held)::DOUBLE / 60 AS litres,
       sum(held)::BIGINT AS metered_s, max(flow) AS peak_flow
FROM p GROUP BY sensor_id, day
