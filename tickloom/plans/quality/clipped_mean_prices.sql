WITH RECURSIVE left_after AS (
    SELECT symbol, date_trunc('hour', event_time) AS hour_start, price, 0 AS rounds FROM finite_ticks
    UNION ALL
    SELECT symbol, hour_start, price, rounds + 1
    FROM (
        SELECT *, bool_or(outside) OVER (PARTITION BY symbol, hour_start) AS drops_any
        FROM (
            SELECT *,
                   abs(price - avg(price) OVER hour)
                       > 3 * stddev_pop(price) OVER hour + 1e-9 * abs(avg(price) OVER hour) AS outside
            FROM left_after
            WINDOW hour AS (PARTITION BY symbol, hour_start)
        )
    )
    WHERE drops_any AND NOT outside
), stages AS (
    SELECT symbol, hour_start, rounds, count(*) AS ticks, avg(price) AS mean FROM left_after GROUP BY ALL
)
SELECT symbol, hour_start, max(ticks) AS tick_count, min(ticks) AS kept_count,
       arg_max(mean, rounds) AS clipped_mean, max(rounds) AS rounds
FROM stages
GROUP BY symbol, hour_start
