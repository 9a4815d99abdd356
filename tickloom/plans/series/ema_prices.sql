SELECT symbol, minute_start, close_price,
       list_reduce(
           list(close_price) OVER (PARTITION BY symbol ORDER BY minute_start),
           lambda ema, next_close: 0.1 * next_close + 0.9 * ema
       ) AS ema
FROM closes
