-- Level readings behind both sides' 3 s watermarks when they arrived.
WITH lg AS (
  SELECT 0 AS side, reading_id AS id, sensor_id, ts, ingest_ts FROM readings WHERE ts IS NOT NULL AND sensor_id IS NOT NULL
  UNION ALL
  SELECT 1, flow_id, sensor_id, ts, ingest_ts FROM flow_readings WHERE ts IS NOT NULL AND sensor_id IS NOT NULL
), mk AS (
  SELECT *, max(CASE WHEN side = 0 THEN ts END) OVER w AS lm, max(CASE WHEN side = 1 THEN ts END) OVER w AS rm FROM lg
  WINDOW w AS (ORDER BY ingest_ts, side, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), late AS (SELECT side, id FROM mk WHERE lm IS NOT NULL AND rm IS NOT NULL AND ts <= least(lm, rm) - 4)
SELECT r.reading_id, r.sensor_id, r.ts, r.vc, r.ingest_ts FROM readings r JOIN late ON late.side = 0 AND late.id = r.reading_id
