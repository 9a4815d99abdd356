-- What an archive of the history and all arrivals holds per day, however its files are cut.
SELECT event_time::DATE AS event_date, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM (SELECT symbol, event_time FROM stored_rows UNION ALL SELECT symbol, event_time FROM arrival_rows)
GROUP BY event_date
