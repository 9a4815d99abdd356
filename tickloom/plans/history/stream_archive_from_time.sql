-- A partition is read from its first record of 9 March or later, whatever the times of those behind that one.
WITH starts AS (
    SELECT log_partition, min(log_offset) AS first_offset
    FROM topic_log
    WHERE appended_at >= TIMESTAMP '2025-03-09'
    GROUP BY log_partition
)
SELECT event_time::DATE AS event_date, symbol, count(*) AS tick_count,
       min(event_time) AS first_event, max(event_time) AS last_event,
       min(price) AS min_price, max(price) AS max_price
FROM topic_ticks JOIN starts USING (log_partition)
WHERE log_offset >= first_offset
GROUP BY ALL
