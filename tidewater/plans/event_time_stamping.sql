-- Each reading with its event-time timestamp.
SELECT reading_id, sensor_id, vc, make_timestamp((ts) * 1000000) AS event_time FROM readings
