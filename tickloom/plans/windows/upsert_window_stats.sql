SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, symbol,
       avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price, count(*) AS tick_count,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS change_kind
FROM (
    SELECT *, time_bucket(INTERVAL 30 SECOND, event_time) - unnest([0, 1]) * INTERVAL 30 SECOND AS window_start
    FROM merged_ticks
    WHERE isfinite(price)
)
GROUP BY window_start, symbol
