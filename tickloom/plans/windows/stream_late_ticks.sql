SELECT symbol, price, event_time, log_partition, log_offset, batch_no, count(*)::INTEGER AS windows_missed
FROM arrival_windows
WHERE closed
GROUP BY row_no, symbol, price, event_time, log_partition, log_offset, batch_no
