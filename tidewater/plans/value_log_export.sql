-- Inbox lines as value-only records.
SELECT 'water.levels.values' AS topic, CAST(NULL AS BLOB) AS "key", encode(line) AS value FROM sensor_lines
