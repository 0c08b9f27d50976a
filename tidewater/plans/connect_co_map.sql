-- Levels and threshold messages mapped to one text output.
SELECT 'reading' AS side, reading_id AS id, CAST(vc AS VARCHAR) AS text FROM readings
UNION ALL SELECT 'update', update_id, value FROM threshold_updates
