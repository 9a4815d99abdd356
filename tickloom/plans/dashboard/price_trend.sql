SELECT symbol,
       row_number() OVER (PARTITION BY symbol ORDER BY event_time, log_partition, log_offset, price) AS point_no,
       event_time, price
FROM valid_ticks
