SELECT symbol, price, strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f') AS event_time
FROM checked_responses
WHERE outcome = 'ok'
