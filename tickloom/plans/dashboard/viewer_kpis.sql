SELECT viewer_id, count(symbol) AS total_events, count(DISTINCT symbol) AS tracked_symbols,
       max(event_time) AS last_event,
       count(*) FILTER (event_time >= t.last_event - INTERVAL 1 MINUTE) AS events_per_min
FROM viewer_settings
LEFT JOIN viewer_ticks AS t USING (viewer_id)
GROUP BY viewer_id
