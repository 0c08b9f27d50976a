-- Readings above the latest valid operator threshold at their arrival, 10 before any.
WITH v AS (
  SELECT update_id, sent_at, CASE WHEN regexp_full_match(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS thr FROM threshold_updates
), ok AS (SELECT * FROM v WHERE thr IS NOT NULL
), j AS (
  SELECT r.reading_id, r.sensor_id, r.ts, r.vc,
         coalesce((SELECT thr FROM ok WHERE ok.sent_at <= r.ingest_ts
                   ORDER BY ok.sent_at DESC, ok.update_id DESC LIMIT 1), 10) AS threshold
  FROM readings r WHERE r.vc IS NOT NULL
)
SELECT reading_id, sensor_id, ts, vc, CAST(threshold AS INTEGER) AS threshold FROM j WHERE vc > threshold
