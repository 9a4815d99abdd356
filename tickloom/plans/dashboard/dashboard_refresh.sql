SELECT count(*) AS total_events, count(DISTINCT symbol) AS tracked_symbols, max(event_time) AS last_event,
       coalesce(strftime(max(event_time), '%Y-%m-%d %H:%M:%S UTC'), 'No data yet') AS last_event_text,
       count(*) FILTER (event_time >= newest - INTERVAL 1 MINUTE) AS events_per_min
FROM (SELECT *, max(event_time) OVER () AS newest FROM topic_history)
