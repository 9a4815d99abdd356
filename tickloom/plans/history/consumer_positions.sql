SELECT log_partition, max(log_offset) FILTER (NOT waits) AS saved_offset,
       min(log_offset) AS earliest_offset, max(log_offset) AS latest_offset,
       count(*) FILTER (waits) AS waiting_records, min(appended_at) FILTER (waits) AS waiting_since,
       0::BIGINT AS lost_offsets
FROM (SELECT *, place >= 2 * ((count(*) OVER () + 5) // 6) AS waits FROM log_by_age)
GROUP BY log_partition
