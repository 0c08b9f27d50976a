-- All readings in shard 0.
SELECT reading_id, sensor_id, vc, 0 AS shard FROM readings
