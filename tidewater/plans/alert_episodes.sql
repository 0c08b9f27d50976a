-- Runs of neighbouring readings above the threshold in force at their arrival, by event time.
WITH v AS (
  SELECT update_id, sent_at, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM threshold_updates
), ok AS (
  SELECT update_id, sent_at, TRY_CAST(t AS INTEGER) AS thr FROM v
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS INTEGER) IS NOT NULL
), h AS (
  SELECT r.*, vc > coalesce((SELECT thr FROM ok WHERE ok.sent_at <= r.ingest_ts
                             ORDER BY ok.sent_at DESC, ok.update_id DESC LIMIT 1), 10) AS high
  FROM readings r WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL AND vc <> -1
), o AS (
  SELECT *, lead(ts) OVER w AS next_ts, row_number() OVER w AS place,
         row_number() OVER (PARTITION BY sensor_id, high ORDER BY ts, ingest_ts, reading_id) AS own_place
  FROM h WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, ingest_ts, reading_id)
)
SELECT sensor_id, arg_min(reading_id, place) AS first_reading_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS cnt,
       max(vc) AS peak_vc, arg_min(ts, (-vc, ts)) AS peak_ts, last(next_ts ORDER BY place) AS cleared_ts
FROM o WHERE high GROUP BY sensor_id, place - own_place
