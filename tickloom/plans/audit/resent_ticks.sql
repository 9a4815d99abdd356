SELECT symbol, price, event_time, count(*) AS copies, min(log_partition) AS first_partition,
       first(log_offset ORDER BY log_partition, log_offset) AS first_offset
FROM valid_ticks
GROUP BY symbol, price, event_time
HAVING copies > 1
