-- The oldest records go first. A window refuses ticks once an earlier batch had one from two minutes past its end.
WITH batches AS (
    SELECT log_partition, log_offset, place // ((count(*) OVER () + 2) // 3) AS batch_no FROM log_by_age
), taken AS (
    SELECT batch_no, symbol, bare_price AS price, event_time,
           time_bucket(INTERVAL 30 SECOND, event_time) - unnest([0, 1]) * INTERVAL 30 SECOND AS window_start
    FROM decoded_records JOIN batches USING (log_partition, log_offset)
    WHERE topic = 'raw_events' AND event_time IS NOT NULL
), watermarks AS (
    SELECT batch_no, max(max(event_time)) OVER earlier - INTERVAL 2 MINUTE AS closed_until
    FROM taken
    GROUP BY batch_no
    WINDOW earlier AS (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, symbol,
       avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price
FROM taken JOIN watermarks USING (batch_no)
WHERE closed_until IS NULL OR window_start + INTERVAL 1 MINUTE > closed_until
GROUP BY window_start, symbol
