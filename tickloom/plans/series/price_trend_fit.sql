SELECT symbol, hour_start, count(*) AS tick_count, avg(price) AS mean_price,
       regr_slope(price, (epoch_us(event_time) - epoch_us(hour_start)) / 6e7) AS slope_per_minute
FROM (SELECT *, date_trunc('hour', event_time) AS hour_start FROM finite_ticks)
GROUP BY symbol, hour_start
HAVING max(event_time) >= min(event_time) + INTERVAL 1 MINUTE
