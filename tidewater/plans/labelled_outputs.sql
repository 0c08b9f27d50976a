-- All readings as main and over-threshold readings as alert.
SELECT 'main' AS label, reading_id, sensor_id, ts, vc FROM readings
UNION ALL SELECT 'alert', reading_id, sensor_id, ts, vc FROM readings WHERE vc > 10
