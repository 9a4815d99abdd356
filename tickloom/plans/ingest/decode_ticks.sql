SELECT topic, log_partition, log_offset, symbol, bare_price AS price, event_time
FROM decoded_records
