SELECT symbol, lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) AS gap_start, event_time AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM valid_ticks
QUALIFY gap_seconds > 120
