SELECT * EXCLUDE (is_new)
FROM merged_ticks
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY event_time DESC, log_partition DESC, log_offset DESC, price DESC
) = 1
