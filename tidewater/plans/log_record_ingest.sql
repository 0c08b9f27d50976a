-- Distinct records with a valid UTF-8 value, as text with their timestamp.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_records WHERE topic = 'water.levels.raw')
SELECT topic, "partition", "offset", try(decode(value)) AS line, "timestamp" AS event_time
FROM d WHERE value IS NOT NULL AND try(decode(value)) IS NOT NULL
