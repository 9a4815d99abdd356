WITH queued AS (
    SELECT appended_at, unnest([150, 20]) AS max_records, unnest([4, 20]) AS refresh_seconds, place
    FROM (SELECT *, row_number() OVER (ORDER BY appended_at, log_partition, log_offset) AS place FROM topic_log)
), due AS (
    SELECT *, (epoch_us(appended_at) - 1) // (refresh_seconds * 1000000) + 1 AS first_poll FROM queued
), waits AS (
    SELECT *, (
        (place + max(first_poll * max_records - place) OVER (PARTITION BY max_records ORDER BY place)) // max_records
        * refresh_seconds * 1000000 - epoch_us(appended_at)
    ) / 1e6 AS wait
    FROM due
)
SELECT max_records, refresh_seconds, date_trunc('hour', appended_at) AS hour_start, count(*) AS record_count,
       count(*) FILTER (wait >= refresh_seconds) AS deferred_count, avg(wait) AS mean_wait, max(wait) AS max_wait
FROM waits
GROUP BY ALL
