WITH spans AS (
    SELECT event_time,
           count(*) OVER (ORDER BY event_time RANGE BETWEEN INTERVAL 3 MINUTE PRECEDING AND CURRENT ROW) AS size
    FROM finite_ticks
    QUALIFY row_number() OVER (PARTITION BY date_trunc('minute', event_time) ORDER BY event_time DESC) = 1
)
SELECT date_trunc('hour', event_time) AS hour_start, max(size) AS size_needed, count(*) AS summaries,
       count(*) FILTER (size > 1500) AS summaries_cut
FROM spans
GROUP BY hour_start
