-- Every distinct record of the source topic, once.
SELECT DISTINCT topic AS source_topic, "partition" AS source_partition, "offset" AS source_offset, "key", value
FROM log_records WHERE topic = 'water.levels.raw'
