-- The records' places from 0, if the partition with the oldest next record always goes first.
SELECT log_partition, log_offset, appended_at, row_number() OVER (ORDER BY due, log_partition, log_offset) - 1 AS place
FROM (SELECT *, max(appended_at) OVER (PARTITION BY log_partition ORDER BY log_offset) AS due FROM topic_log)
