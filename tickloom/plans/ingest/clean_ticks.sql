SELECT topic, symbol, price, event_time, log_partition, log_offset
FROM tick_records
