-- Every reading with every tag of the same sensor.
SELECT r.reading_id, t.tag_id, r.sensor_id, r.vc, t.tag FROM readings r JOIN sensor_tags t ON r.sensor_id = t.sensor_id
