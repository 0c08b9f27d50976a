-- Per 2 s arrival interval: rows, high-water mark, watermark and rows behind the previous one.
WITH r AS (
  SELECT ts, ingest_ts, (epoch_us(ingest_ts) // 2000000) * 2 AS iv FROM readings WHERE ts IS NOT NULL
), per AS (SELECT iv, count(*) AS rows, max(ts) AS imax FROM r GROUP BY iv
), cum AS (SELECT iv, rows, max(imax) OVER (ORDER BY iv ROWS UNBOUNDED PRECEDING) AS max_ts FROM per
), wm AS (SELECT *, max_ts * 1000 - 3001 AS watermark_ms, lag(max_ts * 1000 - 3001) OVER (ORDER BY iv) AS prev_wm FROM cum
), late AS (
  SELECT r.iv, count(*) AS n FROM r JOIN wm USING (iv) WHERE r.ts * 1000 <= wm.prev_wm GROUP BY r.iv
)
SELECT make_timestamp((iv) * 1000000) AS interval_start, rows, max_ts, watermark_ms, coalesce(n, 0) AS late_rows
FROM wm LEFT JOIN late USING (iv)
