-- Top two levels per sliding window over parsed inbox lines in arrival order.
WITH parts AS (
  SELECT file_name, line_no, arrived_at, line, string_split(line, ',') AS f FROM sensor_lines
), parsed AS (
  SELECT file_name, line_no, arrived_at, f[1] AS sensor_id,
         CASE WHEN regexp_full_match(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS ts,
         CASE WHEN regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS vc,
         len(f) AS nf
  FROM parts
), timed AS (
  SELECT * REPLACE (CASE WHEN ts >= 100000000000 THEN ts // 1000 ELSE ts END AS ts)
  FROM parsed WHERE nf >= 3 AND ts IS NOT NULL AND vc IS NOT NULL
), good AS (
  SELECT * FROM timed WHERE ts >= epoch(DATE '0002-01-01') AND ts < epoch(DATE '9999-01-01')
), m AS (
  SELECT *, max(ts) OVER (ORDER BY arrived_at, file_name, line_no
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM good
), w AS (SELECT *, unnest([ts - ((ts % 5) + 5) % 5 - 5, ts - ((ts % 5) + 5) % 5]) AS ws FROM m
), c AS (
  SELECT ws, vc, count(*) AS cnt FROM w WHERE prev_max IS NULL OR prev_max < ws + 13 GROUP BY ws, vc
), k AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, vc) AS rnk FROM c)
SELECT make_timestamp((ws) * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       CAST(rnk AS INTEGER) AS rnk, vc, cnt
FROM k WHERE rnk <= 2
