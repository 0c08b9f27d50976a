-- Bursts that deliver what a feed held back during a silence of over an hour.
WITH r AS (
  SELECT feed, ts, reading_id, epoch_us(ingest_ts) AS seen, CAST(epoch_us(ingest_ts) AS HUGEINT) - CAST(ts AS HUGEINT) * 1000000 AS delay
  FROM readings WHERE ts IS NOT NULL
), p AS (
  SELECT feed, seen AS e, lag(seen) OVER w AS s,
         max(ts) OVER (PARTITION BY feed ORDER BY seen, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM r WHERE delay BETWEEN 0 AND 3600000000 WINDOW w AS (PARTITION BY feed ORDER BY seen, reading_id)
), q AS (SELECT * FROM p WHERE e - s > 3600000000)
SELECT r.feed, make_timestamptz(s) AS silence_start, make_timestamptz(e) AS silence_end,
       make_timestamptz(min(seen)) AS burst_start, make_timestamptz(max(seen)) AS burst_end, count(*) AS cnt,
       CAST(sum(delay) AS DOUBLE) / count(*) / 1e6 AS mean_delay_s, max(delay) / 1e6 AS max_delay_s
FROM r JOIN q ON r.feed = q.feed AND seen > s AND seen <= e + 3600000000 AND CAST(ts AS HUGEINT) * 1000000 < e AND ts > newest
GROUP BY r.feed, s, e HAVING count(*) >= 2
