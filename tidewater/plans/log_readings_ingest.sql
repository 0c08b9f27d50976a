-- Distinct records whose value parses as sensor_id,ts,vc.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_records WHERE topic = 'water.levels.raw'
), t AS (SELECT *, try(decode(value)) AS line FROM d WHERE value IS NOT NULL
), p AS (SELECT *, string_split(line, ',') AS f FROM t WHERE line IS NOT NULL
), q AS (
  SELECT topic, "partition", "offset", f[1] AS sensor_id, CASE WHEN regexp_full_match(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS ts,
         CASE WHEN regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS vc, len(f) AS nf, "timestamp" AS record_ts FROM p
)
SELECT topic, "partition", "offset", sensor_id, ts, vc, record_ts FROM q
WHERE nf >= 3 AND ts IS NOT NULL AND vc IS NOT NULL
