SELECT *, quantile_disc(price, 0.5) OVER minute AS median_price
FROM finite_ticks
WINDOW minute AS (PARTITION BY symbol, date_trunc('minute', event_time))
QUALIFY count(*) OVER minute >= 3 AND median_price > 0 AND price / median_price NOT BETWEEN 0.98 AND 1.02
