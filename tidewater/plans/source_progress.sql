-- Per feed and 5-minute arrival checkpoint: progress, last arrival, idleness, overall progress.
WITH r AS (
  SELECT feed, ts, ingest_ts, (epoch_us(ingest_ts) // 300000000 + 1) * 300 AS e FROM readings WHERE ts IS NOT NULL
), per AS (SELECT feed, e, max(ts) AS mx, max(ingest_ts) AS lst FROM r GROUP BY feed, e
), le AS (SELECT CAST(ceil(max(epoch_us(ingest_ts)) / 300000000.0) AS BIGINT) * 300 AS last_e FROM r
), firsts AS (SELECT feed, min(e) AS first_e FROM per GROUP BY feed
), grid AS (
  SELECT feed, unnest(range(first_e, last_e + 1, 300)) AS e FROM firsts, le
), cum AS (
  SELECT g.feed, g.e,
         max(p.mx) OVER (PARTITION BY g.feed ORDER BY g.e ROWS UNBOUNDED PRECEDING) AS feed_max_ts,
         max(p.lst) OVER (PARTITION BY g.feed ORDER BY g.e ROWS UNBOUNDED PRECEDING) AS last_arrival
  FROM grid g LEFT JOIN per p USING (feed, e)
), idl AS (SELECT *, epoch_us(last_arrival) <= (e - 5) * 1000000 AS idle FROM cum)
SELECT feed, make_timestamp((e) * 1000000) AS checkpoint, feed_max_ts, last_arrival, idle,
       min(CASE WHEN NOT idle THEN feed_max_ts END) OVER (PARTITION BY e) AS progress_ts
FROM idl
