-- Level and flow readings of one sensor in the same 5 s window.
SELECT r.reading_id, f.flow_id, r.sensor_id, make_timestamp((r.ts - ((r.ts % 5) + 5) % 5) * 1000000) AS window_start,
       r.ts, f.ts AS flow_ts, r.vc, f.flow
FROM readings r JOIN flow_readings f
  ON r.sensor_id = f.sensor_id AND r.ts - ((r.ts % 5) + 5) % 5 = f.ts - ((f.ts % 5) + 5) % 5
