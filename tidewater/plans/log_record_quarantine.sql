-- Distinct records whose value is missing, not UTF-8 or not a reading.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_records WHERE topic = 'water.levels.raw'
), t AS (SELECT *, CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) END AS line FROM d
), q AS (
  SELECT *, string_split(line, ',') AS f FROM t
), p AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS ts, CASE WHEN regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS vc, len(f) AS nf FROM q
)
SELECT topic, "partition", "offset", value FROM p
WHERE line IS NULL OR NOT (nf >= 3 AND ts IS NOT NULL AND vc IS NOT NULL)
