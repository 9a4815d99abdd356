WITH placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY symbol ORDER BY event_time, log_partition, log_offset, price)
               - row_number() OVER (PARTITION BY symbol, price ORDER BY event_time, log_partition, log_offset) AS run
    FROM finite_ticks
)
SELECT symbol, min(event_time) AS run_start, max(event_time) AS run_end, price, count(*) AS tick_count
FROM placed
GROUP BY symbol, price, run
HAVING tick_count >= 12 AND run_end >= run_start + INTERVAL 1 MINUTE
