SELECT symbol, date_trunc('minute', event_time) + age * INTERVAL 1 MINUTE AS minute_start,
       last(price ORDER BY event_time, log_partition, log_offset, price) AS price,
       min(age)::INTEGER AS age_minutes
FROM (SELECT *, unnest(range(6)) AS age FROM finite_ticks)
WHERE minute_start <= (SELECT max(event_time) FROM finite_ticks)
GROUP BY symbol, minute_start
