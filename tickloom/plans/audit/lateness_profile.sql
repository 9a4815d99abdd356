WITH lateness AS (
    SELECT log_partition,
           epoch_us(max(event_time) OVER (
               PARTITION BY log_partition ORDER BY log_offset RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           )) - epoch_us(event_time) AS behind
    FROM (SELECT DISTINCT * FROM stored_rows WHERE event_time IS NOT NULL)
)
SELECT log_partition, delay_seconds, count(*) AS tick_count,
       count(*) FILTER (behind > delay_seconds * 1000000::BIGINT) AS late_count
FROM (SELECT *, unnest([0, 30, 120, 600, 3600]) AS delay_seconds FROM lateness)
GROUP BY log_partition, delay_seconds
