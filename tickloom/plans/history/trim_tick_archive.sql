SELECT event_time::DATE AS event_date,
       count(*) FILTER (stays) AS kept_rows,
       count(*) FILTER (stays IS NOT true) AS removed_rows
FROM (SELECT *, event_time >= max(event_time) OVER () - INTERVAL 24 HOUR AS stays FROM stored_rows)
GROUP BY event_date
