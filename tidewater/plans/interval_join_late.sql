-- Interval join within 2 s of rows not behind both sides' 3 s watermarks.
WITH lg AS (
  SELECT 0 AS side, reading_id AS id, sensor_id, ts, ingest_ts FROM readings WHERE ts IS NOT NULL AND sensor_id IS NOT NULL
  UNION ALL
  SELECT 1, flow_id, sensor_id, ts, ingest_ts FROM flow_readings WHERE ts IS NOT NULL AND sensor_id IS NOT NULL
), mk AS (
  SELECT *, max(CASE WHEN side = 0 THEN ts END) OVER w AS lm, max(CASE WHEN side = 1 THEN ts END) OVER w AS rm FROM lg
  WINDOW w AS (ORDER BY ingest_ts, side, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), ok AS (SELECT side, id FROM mk WHERE NOT (lm IS NOT NULL AND rm IS NOT NULL AND ts <= least(lm, rm) - 4))
SELECT r.reading_id, f.flow_id, r.sensor_id, r.ts, f.ts AS flow_ts, r.vc, f.flow
FROM readings r JOIN ok a ON a.side = 0 AND a.id = r.reading_id
JOIN flow_readings f ON f.sensor_id = r.sensor_id AND f.ts BETWEEN r.ts - 2 AND r.ts + 2
JOIN ok b ON b.side = 1 AND b.id = f.flow_id
