SELECT symbol, price, strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f') AS event_time
FROM finite_ticks
