WITH holdings AS (
    SELECT symbol, price, event_time AS since,
           least(
               lead(event_time) OVER (PARTITION BY symbol ORDER BY event_time, log_partition, log_offset, price),
               event_time + INTERVAL 2 MINUTE
           ) AS until
    FROM finite_ticks
), parts AS (
    SELECT *, epoch_us(least(until, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(since, hour_start)) AS held
    FROM (SELECT *, date_trunc('hour', since) + unnest([0, 1]) * INTERVAL 1 HOUR AS hour_start FROM holdings)
)
SELECT symbol, hour_start, sum(price * held) / sum(held) AS weighted_price, sum(held) / 1e6 AS covered_seconds
FROM parts
WHERE held > 0
GROUP BY symbol, hour_start
