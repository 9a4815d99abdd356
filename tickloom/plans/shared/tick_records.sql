-- The records that are ticks when read tolerantly, repeats included.
SELECT topic, symbol, price, event_time, log_partition, log_offset, appended_at
FROM decoded_records
WHERE symbol IS NOT NULL AND price IS NOT NULL AND event_time IS NOT NULL
