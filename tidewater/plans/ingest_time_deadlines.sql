-- Arrival-clock timers at ingest_ts + 5 s, one per sensor and arrival time.
SELECT sensor_id, ingest_ts + INTERVAL 5 SECOND AS fire_at, count(*) AS registrations
FROM readings WHERE sensor_id IS NOT NULL GROUP BY ALL
