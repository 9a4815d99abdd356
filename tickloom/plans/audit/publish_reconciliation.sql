SELECT response_id, poller_id, r.symbol, fetched_at, count(t.log_offset) AS copies
FROM checked_responses AS r
LEFT JOIN topic_ticks AS t ON t.symbol = r.symbol AND t.price = r.price AND t.event_time = r.fetched_at
WHERE outcome = 'ok'
GROUP BY response_id, poller_id, r.symbol, fetched_at
HAVING copies <> 1
