-- Log returns between the closes of adjacent minutes, without bad prints.
SELECT later.symbol, later.minute_start, ln(later.close_price / earlier.close_price) AS log_return
FROM closes AS later
JOIN closes AS earlier
  ON earlier.symbol = later.symbol AND earlier.minute_start = later.minute_start - INTERVAL 1 MINUTE
WHERE abs(ln(later.close_price / earlier.close_price)) <= 0.02
