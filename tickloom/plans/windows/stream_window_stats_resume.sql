SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, symbol,
       avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price
FROM record_windows
WHERE appended_at < TIMESTAMP '2025-03-09'
   OR window_start + INTERVAL 1 MINUTE > (
          SELECT coalesce(max(event_time) - INTERVAL 2 MINUTE, '-infinity')
          FROM record_windows
          WHERE appended_at < TIMESTAMP '2025-03-09'
      )
GROUP BY window_start, symbol
