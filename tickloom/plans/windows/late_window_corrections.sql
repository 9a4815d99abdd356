SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, symbol,
       count(*) FILTER (closed) AS missed_rows, avg(price) FILTER (NOT closed) AS reported_avg_price,
       avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price, count(price) AS price_count
FROM arrival_windows
GROUP BY window_start, symbol
HAVING missed_rows > 0
