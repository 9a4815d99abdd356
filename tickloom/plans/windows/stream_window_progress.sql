WITH batches AS (
    SELECT batch_no, count(*) AS input_rows,
           date_trunc('millisecond', max(max(event_time)) OVER (ORDER BY batch_no) - INTERVAL 2 MINUTE) AS closed_until
    FROM arrival_rows
    GROUP BY batch_no
), misses AS (
    SELECT batch_no, count(*) AS missed FROM arrival_windows WHERE closed GROUP BY batch_no, row_no
)
SELECT *,
       (SELECT count(*) FROM misses WHERE batch_no = batches.batch_no) AS late_rows,
       (SELECT count(*) FROM misses WHERE batch_no = batches.batch_no AND missed = 2) AS dropped_rows,
       (SELECT count(DISTINCT (symbol, window_start)) FROM arrival_windows
        WHERE batch_no <= batches.batch_no AND window_start + INTERVAL 1 MINUTE > closed_until) AS open_windows
FROM batches
