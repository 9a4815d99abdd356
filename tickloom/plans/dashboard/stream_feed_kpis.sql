WITH so_far AS (
    SELECT batch_no, symbol, event_time, max(event_time) OVER (PARTITION BY batch_no) AS newest
    FROM (SELECT DISTINCT batch_no FROM tick_arrivals)
    LEFT JOIN valid_arrivals ON first_batch <= batch_no
)
SELECT batch_no, count(symbol) AS total_events, count(DISTINCT symbol) AS tracked_symbols,
       max(event_time) AS last_event, count(*) FILTER (event_time >= newest - INTERVAL 1 MINUTE) AS events_per_min
FROM so_far
GROUP BY batch_no
