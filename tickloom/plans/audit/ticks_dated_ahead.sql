SELECT DISTINCT topic, log_partition, log_offset, symbol, bare_price AS price, event_time,
       epoch_us(event_time) - epoch_us(appended_at) AS ahead_micros
FROM decoded_records
WHERE event_time > appended_at
