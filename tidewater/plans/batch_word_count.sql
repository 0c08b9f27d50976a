-- Occurrences of each word over all note lines.
WITH w AS (
  SELECT *, CASE WHEN position(' ' IN line) = 0 THEN [line]
                 WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS ws
  FROM text_lines
)
SELECT word, count(*) AS cnt FROM (SELECT unnest(ws) AS word FROM w) GROUP BY word
