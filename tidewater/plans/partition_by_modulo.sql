-- Shard by level modulo 8, never negative.
SELECT reading_id, sensor_id, vc, CAST(coalesce(((vc % 8) + 8) % 8, 0) AS INTEGER) AS shard FROM readings
