-- Each symbol's last positive price in every minute.
SELECT symbol, date_trunc('minute', event_time) AS minute_start,
       last(price ORDER BY event_time, log_partition, log_offset, price) AS close_price
FROM positive_ticks
GROUP BY ALL
