WITH peaks AS (
    SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY event_time, log_partition, log_offset, price) AS peak
    FROM positive_ticks
)
SELECT symbol, 1 - price / peak AS drawdown, peak AS peak_price, price AS trough_price, event_time AS trough_time
FROM peaks
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY 1 - price / peak DESC, event_time, log_partition, log_offset, price
) = 1
