-- Stored and arrived ticks together, each once.
SELECT symbol, price, event_time, log_partition, log_offset, bool_and(is_new) AS is_new
FROM (
    SELECT *, false AS is_new FROM valid_ticks
    UNION ALL
    SELECT * EXCLUDE (first_batch), true FROM valid_arrivals
)
GROUP BY ALL
