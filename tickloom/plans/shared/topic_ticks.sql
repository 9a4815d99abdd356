-- The distinct ticks of the usual topic.
SELECT DISTINCT * EXCLUDE (topic) FROM tick_records WHERE topic = 'raw_events'
