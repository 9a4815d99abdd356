SELECT DISTINCT symbol, price, event_time, log_partition, log_offset
FROM tick_records
WHERE topic = 'backup_events'
ORDER BY event_time DESC, log_partition DESC, log_offset DESC
LIMIT 1500
