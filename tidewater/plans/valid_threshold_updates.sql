-- Operator updates that set a threshold, with the parsed value.
WITH v AS (SELECT update_id, sent_at, CASE WHEN regexp_full_match(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS threshold FROM threshold_updates)
SELECT * FROM v WHERE threshold IS NOT NULL
