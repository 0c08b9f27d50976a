-- Readings as text lines with their arrival-hour folder in UTC+8.
SELECT strftime(timezone('Asia/Shanghai', ingest_ts), '%Y-%m-%d--%H') AS bucket,
       concat_ws(',', coalesce(sensor_id, ''), coalesce(CAST(ts AS VARCHAR), ''), coalesce(CAST(vc AS VARCHAR), '')) AS line
FROM readings
