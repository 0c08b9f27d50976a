-- One row per sensor: site name, latest level and flow, threshold in force and alarm state.
WITH ids AS (
  SELECT sensor_id FROM readings UNION SELECT sensor_id FROM flow_readings UNION SELECT sensor_id FROM sensor_tags
), lv AS (
  SELECT sensor_id, vc, ts FROM readings WHERE ts IS NOT NULL AND vc IS NOT NULL AND vc <> -1
  QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, ingest_ts DESC, reading_id DESC) = 1
), fl AS (
  SELECT sensor_id, flow, ts FROM flow_readings WHERE ts IS NOT NULL AND flow IS NOT NULL AND flow <> -1
  QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, ingest_ts DESC, flow_id DESC) = 1
), tg AS (
  SELECT sensor_id, tag FROM sensor_tags WHERE tag IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY tagged_at DESC, tag_id DESC) = 1
), v AS (SELECT update_id, sent_at, CASE WHEN regexp_full_match(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS threshold FROM threshold_updates
), th AS (SELECT coalesce((SELECT threshold FROM v WHERE threshold IS NOT NULL ORDER BY sent_at DESC, update_id DESC LIMIT 1), 10) AS threshold)
SELECT ids.sensor_id, tg.tag AS site, lv.vc AS level, lv.ts AS level_ts, fl.flow, fl.ts AS flow_ts, th.threshold, lv.vc > th.threshold AS alarm
FROM ids LEFT JOIN lv USING (sensor_id) LEFT JOIN fl USING (sensor_id) LEFT JOIN tg USING (sensor_id), th
WHERE ids.sensor_id IS NOT NULL
