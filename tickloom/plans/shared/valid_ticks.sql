-- Distinct stored ticks with a symbol, a time and a price other than NaN.
SELECT DISTINCT *
FROM stored_rows
WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND NOT isnan(price)
