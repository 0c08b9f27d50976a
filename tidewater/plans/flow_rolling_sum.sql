-- Running flow total per meter in arrival order.
SELECT flow_id, sensor_id, sum(CAST(flow AS BIGINT)) OVER (PARTITION BY sensor_id ORDER BY ingest_ts, flow_id
                                                         ROWS UNBOUNDED PRECEDING) AS flow_sum
FROM flow_readings WHERE sensor_id IS NOT NULL AND flow IS NOT NULL
