SELECT DISTINCT batch_no, window_start, window_start + INTERVAL 1 MINUTE AS window_end, symbol,
       avg(price) OVER so_far AS avg_price, max(price) OVER so_far AS max_price, min(price) OVER so_far AS min_price
FROM arrival_windows
WHERE NOT closed
WINDOW so_far AS (PARTITION BY window_start, symbol ORDER BY batch_no)
