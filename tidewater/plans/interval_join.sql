-- Flow readings from 4 s before to 2 s after each level reading of the same sensor.
SELECT r.reading_id, f.flow_id, r.sensor_id, r.ts, f.ts AS flow_ts, r.vc, f.flow
FROM readings r JOIN flow_readings f ON r.sensor_id = f.sensor_id AND f.ts BETWEEN r.ts - 4 AND r.ts + 2
