SELECT symbol, row_number() OVER series AS point_no, event_time, price,
       ln(price / lag(price) OVER series) AS log_return,
       (epoch_us(event_time) - epoch_us(lag(event_time) OVER series)) / 1e6 AS elapsed_seconds
FROM positive_ticks
WINDOW series AS (PARTITION BY symbol ORDER BY event_time, log_partition, log_offset, price)
