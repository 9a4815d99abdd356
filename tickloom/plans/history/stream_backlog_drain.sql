-- Partitions take turns, and begin again with the first one after the stop.
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY log_partition ORDER BY log_offset) AS place,
           (count(*) OVER () + 5) // 6 AS batch_size
    FROM topic_log
), runs AS (
    SELECT *, row_number() OVER (ORDER BY place, log_partition) > 2 * batch_size AS resumed FROM placed
), turns AS (
    SELECT *, row_number() OVER (PARTITION BY resumed, log_partition ORDER BY log_offset) AS turn FROM runs
)
SELECT log_partition, log_offset, appended_at, octet_length(payload)::INTEGER AS payload_bytes,
       ((row_number() OVER (PARTITION BY resumed ORDER BY turn, log_partition) - 1) // batch_size
        + if(resumed, 3, 1))::INTEGER AS batch_no
FROM turns
