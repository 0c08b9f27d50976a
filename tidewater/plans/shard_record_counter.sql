-- Running row count per feed in arrival order.
SELECT reading_id, feed, row_number() OVER (PARTITION BY feed ORDER BY ingest_ts, reading_id) AS n FROM readings
