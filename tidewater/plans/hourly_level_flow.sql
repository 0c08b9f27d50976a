-- Per sensor and event-time hour: level count and mean beside flow count and total.
WITH lv AS (
  SELECT sensor_id, ts - ((ts % 3600) + 3600) % 3600 AS h, count(vc) AS level_cnt, avg(vc) AS vc_avg
  FROM readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
), fl AS (
  SELECT sensor_id, ts - ((ts % 3600) + 3600) % 3600 AS h, count(flow) AS flow_cnt, sum(CAST(flow AS BIGINT)) AS flow_sum
  FROM flow_readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)
SELECT coalesce(lv.sensor_id, fl.sensor_id) AS sensor_id, make_timestamp(coalesce(lv.h, fl.h) * 1000000) AS hour,
       coalesce(level_cnt, 0) AS level_cnt, vc_avg, coalesce(flow_cnt, 0) AS flow_cnt, flow_sum
FROM lv FULL OUTER JOIN fl ON lv.sensor_id = fl.sensor_id AND lv.h = fl.h
