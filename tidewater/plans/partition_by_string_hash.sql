-- Shard by the 32-bit string hash of the sensor name modulo 8.
WITH u AS (
  SELECT *, flatten(list_transform(string_split(sensor_id, ''), lambda c: CASE WHEN ord(c) > 65535
           THEN [55296 + ((ord(c) - 65536) >> 10), 56320 + ((ord(c) - 65536) & 1023)] ELSE [ord(c)] END)) AS units
  FROM readings
), h AS (
  SELECT *, list_reduce(list_prepend(CAST(0 AS BIGINT), list_transform(units, lambda x: CAST(x AS BIGINT))),
                        lambda a, x: (a * 31 + x) % 4294967296) AS uh FROM u
)
SELECT reading_id, sensor_id, vc,
       CAST(CASE WHEN sensor_id IS NULL THEN 0
                 ELSE (((CASE WHEN uh >= 2147483648 THEN uh - 4294967296 ELSE uh END) % 8) + 8) % 8 END AS INTEGER) AS shard
FROM h
