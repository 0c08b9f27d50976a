-- Each reading with its route.
SELECT CASE WHEN sensor_id = 'ws-0000001' THEN 'ws-0000001' WHEN sensor_id = 'ws-0000002' THEN 'ws-0000002'
            ELSE 'main' END AS route, reading_id, sensor_id, ts, vc FROM readings
