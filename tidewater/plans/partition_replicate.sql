-- The threshold updates once in each of 8 shards.
SELECT CAST(s AS INTEGER) AS shard, update_id, value FROM threshold_updates, range(8) t(s)
