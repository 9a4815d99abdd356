SELECT response_id, log_partition, log_offset, r.symbol, epoch_us(appended_at) - epoch_us(fetched_at) AS delay_micros
FROM checked_responses AS r
JOIN topic_ticks AS t ON t.symbol = r.symbol AND t.price = r.price AND t.event_time = r.fetched_at
WHERE outcome = 'ok' AND abs(delay_micros) <= 120000000
