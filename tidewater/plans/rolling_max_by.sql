-- The earliest reading with the highest level so far.
WITH b AS (
  SELECT reading_id, sensor_id,
         max({'v': vc, 'at': -epoch_us(ingest_ts), 'id': -reading_id, 'ts': ts}) OVER w AS m FROM readings WHERE sensor_id IS NOT NULL AND vc IS NOT NULL WINDOW w AS (PARTITION BY sensor_id ORDER BY ingest_ts, reading_id ROWS UNBOUNDED PRECEDING)
)
SELECT reading_id, sensor_id, -m.id AS by_reading_id, m.ts AS ts, m.v AS vc FROM b
