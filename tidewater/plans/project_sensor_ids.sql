-- Each reading's sensor name.
SELECT reading_id, sensor_id FROM readings
