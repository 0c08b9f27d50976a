-- Inbox lines that do not parse as sensor_id,ts,vc.
WITH parts AS (SELECT file_name, line_no, line, string_split(line, ',') AS f FROM sensor_lines
), parsed AS (
  SELECT file_name, line_no, line, CASE WHEN regexp_full_match(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS ts, CASE WHEN regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS vc, len(f) AS nf
  FROM parts
)
SELECT file_name, line_no, line FROM parsed WHERE NOT (nf >= 3 AND ts IS NOT NULL AND vc IS NOT NULL)
