SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, symbol,
       avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price
FROM (
    SELECT *, time_bucket(INTERVAL 30 SECOND, fetched_at) - unnest([0, 1]) * INTERVAL 30 SECOND AS window_start
    FROM checked_responses
    WHERE outcome = 'ok'
)
GROUP BY window_start, symbol
