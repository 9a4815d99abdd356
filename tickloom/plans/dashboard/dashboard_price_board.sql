WITH chosen AS (
    SELECT *, CASE WHEN event_time >= max(event_time) OVER () - INTERVAL 3 MINUTE THEN price END AS recent
    FROM topic_history
    WHERE symbol IN ('MIRQDOLQ', 'TALZORVK', 'JOXADOLQ', 'ZUMQVAXQ')
)
SELECT symbol, last(price ORDER BY event_time, log_partition, log_offset) AS last_price,
       max(event_time) AS last_event, count(recent) AS points,
       round_even(avg(recent) * 1e5, 0) / 1e5 AS avg_price, round_even(max(recent) * 1e5, 0) / 1e5 AS max_price,
       round_even(min(recent) * 1e5, 0) / 1e5 AS min_price
FROM chosen
GROUP BY symbol
