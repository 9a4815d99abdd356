-- Every arrival in both its windows, and whether earlier deliveries had closed the window.
WITH deliveries AS (
    SELECT batch_no,
           max(max(event_time)) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM arrival_rows
    GROUP BY batch_no
)
SELECT *, coalesce(window_start + INTERVAL 1 MINUTE <= newest - INTERVAL 2 MINUTE, false) AS closed
FROM (
    SELECT *, time_bucket(INTERVAL 30 SECOND, event_time) - unnest([0, 1]) * INTERVAL 30 SECOND AS window_start
    FROM (SELECT *, row_number() OVER () AS row_no FROM arrival_rows WHERE event_time IS NOT NULL)
)
JOIN deliveries USING (batch_no)
