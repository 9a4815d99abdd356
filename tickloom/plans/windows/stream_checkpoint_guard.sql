WITH first_run AS (
    SELECT count(*) AS rows_read, max(event_time) - INTERVAL 2 MINUTE AS closed_until
    FROM arrival_rows
    WHERE batch_no < 3
), figures AS (
    SELECT (SELECT rows_read FROM first_run) AS first_rows,
           (SELECT count(*) FROM tick_arrivals WHERE batch_no >= 3) AS later_rows,
           count(DISTINCT (symbol, window_start)) FILTER (batch_no < 3) AS first_windows,
           count(DISTINCT (symbol, window_start)) AS all_windows
    FROM arrival_windows
    WHERE batch_no < 3 OR (window_start + INTERVAL 1 MINUTE <= (SELECT closed_until FROM first_run)) IS NOT true
)
SELECT unnest([1, 2, 3, 4]) AS start_no, unnest([60, 60, 120, 60]) AS window_seconds,
       unnest([30, 20, 30, 30]) AS slide_seconds, unnest(['new', 'refused', 'refused', 'resumed']) AS outcome,
       unnest([first_rows, 0, 0, later_rows]) AS rows_read,
       unnest([first_windows, first_windows, first_windows, all_windows]) AS result_rows
FROM figures
