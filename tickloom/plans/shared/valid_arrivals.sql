-- Each valid arriving tick once, with the delivery that first brought it.
SELECT symbol, price, event_time, log_partition, log_offset, min(batch_no) AS first_batch
FROM arrival_rows
WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND NOT isnan(price)
GROUP BY ALL
