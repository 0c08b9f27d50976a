-- The readings of the hot sensor.
SELECT reading_id, sensor_id, ts, vc FROM readings WHERE sensor_id = 'ws-0000001'
