-- Inbox lines as records keyed by their first comma field.
SELECT 'water.levels.keyed' AS topic, encode(split_part(line, ',', 1)) AS "key", encode(line) AS value FROM sensor_lines
