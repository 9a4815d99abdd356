SELECT grain, date_trunc(grain, event_time) AS period_start, symbol,
       avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price, count(*) AS tick_count
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM finite_ticks)
GROUP BY ALL
