WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY topic, log_partition, log_offset) = 1 AS is_first
    FROM decoded_records
    WHERE symbol IS NOT NULL AND event_time IS NOT NULL
)
SELECT topic, symbol, date_trunc('minute', event_time) AS minute_start,
       avg(bare_price) AS window_job_mean, avg(price) FILTER (is_first) AS dashboard_mean,
       count(*) FILTER (NOT is_first) AS repeats,
       count(*) FILTER (is_first AND bare_price IS NULL AND price IS NOT NULL) AS quoted_prices,
       count(*) FILTER (is_first AND NOT isfinite(bare_price)) AS non_finite_prices
FROM numbered
GROUP BY topic, symbol, minute_start
HAVING (window_job_mean IS NULL) <> (dashboard_mean IS NULL)
    OR abs(window_job_mean - dashboard_mean) > 1e-4 * abs(dashboard_mean)
