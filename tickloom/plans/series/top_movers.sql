WITH moves AS (
    SELECT date_trunc('hour', event_time) AS hour_start, symbol,
           first(price ORDER BY event_time, log_partition, log_offset, price) AS first_price,
           last(price ORDER BY event_time, log_partition, log_offset, price) AS last_price
    FROM positive_ticks
    GROUP BY hour_start, symbol
    HAVING count(*) >= 2
)
SELECT hour_start,
       row_number() OVER (
           PARTITION BY hour_start ORDER BY abs(last_price / first_price - 1) DESC, symbol
       )::INTEGER AS move_rank,
       symbol, first_price, last_price, last_price / first_price - 1 AS price_change
FROM moves
QUALIFY move_rank <= 10
