SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, symbol,
       avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price
FROM record_windows
GROUP BY window_start, symbol
