-- Silences of more than an hour between consecutive arrivals of each feed.
WITH r AS (
  SELECT feed, reading_id, ingest_ts,
         lag(ingest_ts) OVER (PARTITION BY feed ORDER BY ingest_ts, reading_id) AS prev
  FROM readings
)
SELECT feed, prev AS silence_start, ingest_ts AS silence_end,
       (epoch_us(ingest_ts) - epoch_us(prev)) / 1000000.0 AS silence_s, reading_id AS next_reading_id
FROM r WHERE (epoch_us(ingest_ts) - epoch_us(prev)) / 1000000.0 > 3600
