-- Readings whose level exceeds 10.
SELECT reading_id, sensor_id, ts, vc FROM readings WHERE vc > 10
