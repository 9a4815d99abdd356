SELECT symbol, date_trunc('minute', event_time) AS bar_start,
       first(price ORDER BY event_time, log_partition, log_offset, price) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY event_time, log_partition, log_offset, price) AS close_price,
       count(*) AS tick_count
FROM finite_ticks
GROUP BY ALL
