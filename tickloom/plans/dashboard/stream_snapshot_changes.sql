WITH known AS (
    SELECT *, NULL::INTEGER AS batch_no FROM valid_ticks
    UNION ALL
    SELECT * FROM valid_arrivals
), ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY symbol ORDER BY event_time, log_partition, log_offset, price) AS place
    FROM known
), newest AS (
    SELECT * FROM ranked QUALIFY row_number() OVER (PARTITION BY symbol, batch_no ORDER BY place DESC) = 1
)
SELECT batch_no, symbol, price, event_time, log_partition, log_offset,
       arg_max(price, place) OVER earlier AS previous_price, arg_max(event_time, place) OVER earlier AS previous_time
FROM newest
WINDOW earlier AS (PARTITION BY symbol ORDER BY batch_no NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY batch_no IS NOT NULL AND place > coalesce(max(place) OVER earlier, 0)
