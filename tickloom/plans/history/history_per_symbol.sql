SELECT *,
       row_number() OVER (
           PARTITION BY symbol ORDER BY event_time DESC, log_partition DESC, log_offset DESC, price DESC
       )::INTEGER AS age_rank
FROM valid_ticks
QUALIFY age_rank <= 200
