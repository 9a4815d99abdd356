-- The bounded history of the usual topic.
SELECT * EXCLUDE (appended_at)
FROM topic_ticks
ORDER BY event_time DESC, log_partition DESC, log_offset DESC
LIMIT 1500
