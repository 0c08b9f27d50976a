-- Running count of each word at every occurrence, in arrival order.
WITH w AS (
  SELECT *, CASE WHEN position(' ' IN line) = 0 THEN [line]
                 WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS ws
  FROM text_lines
), o AS (
  SELECT arrived_at, file_name, line_no, unnest(ws) AS word, generate_subscripts(ws, 1) - 1 AS pos FROM w
)
SELECT file_name, line_no, CAST(pos AS INTEGER) AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY arrived_at, file_name, line_no, pos ROWS UNBOUNDED PRECEDING) AS cnt
FROM o
