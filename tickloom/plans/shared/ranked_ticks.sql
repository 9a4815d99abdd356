-- Valid ticks numbered from the newest, over all symbols.
SELECT *,
       row_number() OVER (
           ORDER BY event_time DESC, log_partition DESC, log_offset DESC, symbol DESC, price DESC
       ) AS age_rank
FROM valid_ticks
