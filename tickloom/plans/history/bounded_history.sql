SELECT * EXCLUDE (is_new)
FROM merged_ticks
ORDER BY event_time DESC, log_partition DESC, log_offset DESC, symbol DESC, price DESC
LIMIT 1500
