SELECT *
FROM finite_ticks
WINDOW bucket AS (PARTITION BY symbol, time_bucket(INTERVAL 5 MINUTE, event_time))
QUALIFY 1 IN (
    row_number() OVER (bucket ORDER BY event_time, log_partition, log_offset, price),
    row_number() OVER (bucket ORDER BY event_time DESC, log_partition DESC, log_offset DESC, price DESC),
    row_number() OVER (bucket ORDER BY price, event_time, log_partition, log_offset),
    row_number() OVER (bucket ORDER BY price DESC, event_time, log_partition, log_offset)
)
