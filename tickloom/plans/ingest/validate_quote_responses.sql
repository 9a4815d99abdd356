SELECT response_id, outcome,
       CASE WHEN outcome = 'ok' THEN symbol END AS symbol,
       CASE WHEN outcome = 'ok' THEN price END AS price,
       CASE WHEN outcome = 'ok' THEN fetched_at END AS event_time
FROM checked_responses
