SELECT age_rank::INTEGER AS tape_rank, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS event_time,
       symbol, price, log_partition, log_offset
FROM ranked_ticks
WHERE age_rank <= 40
