WITH usable AS (
    SELECT *, date_trunc('minute', event_time) AS bar_start
    FROM arrival_rows
    WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND isfinite(price)
), deliveries AS (
    SELECT batch_no,
           max(max(event_time)) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
           max(max(event_time)) OVER () AS at_the_end
    FROM usable
    GROUP BY batch_no
)
SELECT symbol, bar_start,
       first(price ORDER BY event_time, log_partition, log_offset, price) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY event_time, log_partition, log_offset, price) AS close_price
FROM usable
JOIN deliveries USING (batch_no)
WHERE (before IS NULL OR bar_start + INTERVAL 3 MINUTE > before) AND bar_start + INTERVAL 3 MINUTE <= at_the_end
GROUP BY symbol, bar_start
