SELECT viewer_id, symbol,
       round_even(avg(price) * 1e5, 0) / 1e5 AS avg_price, round_even(max(price) * 1e5, 0) / 1e5 AS max_price,
       round_even(min(price) * 1e5, 0) / 1e5 AS min_price, count(*) AS points
FROM viewer_ticks
WHERE event_time >= last_event - INTERVAL 3 MINUTE
GROUP BY viewer_id, symbol
