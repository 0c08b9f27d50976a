-- Timers at ts + 5 s per sensor that the final 3 s watermark fires.
WITH r AS (SELECT * FROM readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL)
SELECT sensor_id, make_timestamp((ts + 5) * 1000000) AS deadline, count(*) AS registrations FROM r
WHERE (ts + 5) * 1000 <= (SELECT max(ts) FROM r) * 1000 - 3001
GROUP BY sensor_id, ts + 5
