-- Every tick that a viewer sees, with the time of the newest of them.
SELECT viewer_id, t.*, max(event_time) OVER (PARTITION BY viewer_id) AS last_event
FROM viewer_settings AS v
JOIN ranked_ticks AS t ON t.age_rank <= v.history_limit
WHERE coalesce(len(v.symbols), 0) = 0 OR list_contains(v.symbols, t.symbol)
