SELECT symbol, date_trunc('hour', minute_start) AS hour_start, count(*) AS return_count,
       sqrt(sum(log_return * log_return)) AS volatility
FROM minute_returns
GROUP BY ALL
