SELECT symbol, event_time, avg(price) OVER frame AS avg_price, max(price) OVER frame AS max_price,
       min(price) OVER frame AS min_price, count(*) OVER frame AS points
FROM finite_ticks
WINDOW frame AS (PARTITION BY symbol ORDER BY event_time RANGE BETWEEN INTERVAL 3 MINUTE PRECEDING AND CURRENT ROW)
QUALIFY row_number() OVER (PARTITION BY symbol, event_time) = 1
