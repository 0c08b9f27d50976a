-- The two most frequent levels per 10 s window sliding by 5 s, as lists.
WITH r AS (
  SELECT reading_id, ts, vc, ingest_ts FROM readings WHERE ts IS NOT NULL AND vc IS NOT NULL
), m AS (SELECT *, max(ts) OVER (ORDER BY ingest_ts, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM r
), w AS (SELECT *, unnest([ts - ((ts % 5) + 5) % 5 - 5, ts - ((ts % 5) + 5) % 5]) AS ws FROM m
), c AS (
  SELECT ws, vc, count(*) AS cnt FROM w WHERE prev_max IS NULL OR prev_max < ws + 13 GROUP BY ws, vc
), k AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, vc) AS rnk FROM c)
SELECT make_timestamp((ws) * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       list(vc ORDER BY rnk) AS top_vc, list(cnt ORDER BY rnk) AS top_cnt
FROM k WHERE rnk <= 2 GROUP BY ws
