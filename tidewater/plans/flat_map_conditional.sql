-- The level for one sensor, time then level for another.
SELECT reading_id, 0 AS pos, CAST(vc AS VARCHAR) AS value FROM readings WHERE sensor_id = 'ws-0000001'
UNION ALL SELECT reading_id, 0, CAST(ts AS VARCHAR) FROM readings WHERE sensor_id = 'ws-0000002'
UNION ALL SELECT reading_id, 1, CAST(vc AS VARCHAR) FROM readings WHERE sensor_id = 'ws-0000002'
