SELECT topic, log_partition,
       lag(log_offset) OVER (PARTITION BY topic, log_partition ORDER BY log_offset) + 1 AS first_missing,
       log_offset - 1 AS last_missing, log_offset - first_missing AS missing_count,
       make_timestamp(epoch_us(appended_at)) AS resumed_at
FROM topic_records
QUALIFY missing_count > 0
