-- Per sensor and 10 s arrival window: bounds, count and rows in arrival order.
WITH r AS (
  SELECT *, epoch_us(ingest_ts) - epoch_us(ingest_ts) % 10000000 AS wus FROM readings WHERE sensor_id IS NOT NULL
)
SELECT sensor_id, make_timestamp(wus) AS window_start, make_timestamp(wus + 10000000) AS window_end, count(*) AS cnt,
       list(reading_id ORDER BY ingest_ts, reading_id) AS reading_ids, list(vc ORDER BY ingest_ts, reading_id) AS vcs
FROM r GROUP BY sensor_id, wus
