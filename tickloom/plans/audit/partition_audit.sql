SELECT topic, log_partition, count(*) AS delivered_rows, count(DISTINCT log_offset) AS distinct_offsets,
       delivered_rows - distinct_offsets AS redelivered_rows,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       last_offset - first_offset + 1 - distinct_offsets AS missing_offsets,
       make_timestamp(epoch_us(max(appended_at))) AS last_appended
FROM topic_records
GROUP BY topic, log_partition
