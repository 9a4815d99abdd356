WITH histories AS (
    SELECT *, max(event_time) OVER (PARTITION BY batch_no) AS newest
    FROM (SELECT DISTINCT batch_no FROM tick_arrivals)
    JOIN valid_arrivals ON first_batch <= batch_no
    QUALIFY row_number() OVER (
        PARTITION BY batch_no
        ORDER BY event_time DESC, log_partition DESC, log_offset DESC, symbol DESC, price DESC
    ) <= 1500
)
SELECT batch_no, symbol,
       round_even(avg(price) * 1e5, 0) / 1e5 AS avg_price, round_even(max(price) * 1e5, 0) / 1e5 AS max_price,
       round_even(min(price) * 1e5, 0) / 1e5 AS min_price, count(*) AS points
FROM histories
WHERE event_time >= newest - INTERVAL 3 MINUTE
GROUP BY batch_no, symbol
