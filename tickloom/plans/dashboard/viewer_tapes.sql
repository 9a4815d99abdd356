SELECT viewer_id, row_number() OVER (PARTITION BY viewer_id ORDER BY age_rank)::INTEGER AS tape_rank,
       strftime(event_time, '%Y-%m-%d %H:%M:%S') AS event_time, symbol, price, log_partition, log_offset
FROM viewer_ticks
QUALIFY tape_rank <= 40
