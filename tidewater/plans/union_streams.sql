-- Level and flow readings as one stream of values.
SELECT 'level' AS source, reading_id AS id, sensor_id, ts, vc AS value FROM readings
UNION ALL SELECT 'flow', flow_id, sensor_id, ts, flow FROM flow_readings
