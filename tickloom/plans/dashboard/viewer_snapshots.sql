SELECT viewer_id, symbol, price, event_time, log_partition, log_offset
FROM viewer_ticks
QUALIFY age_rank = min(age_rank) OVER (PARTITION BY viewer_id, symbol)
