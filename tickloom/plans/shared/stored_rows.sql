-- The stored history as it is, with times as zone-less UTC.
SELECT symbol, price, make_timestamp(epoch_us(event_time)) AS event_time, log_partition, log_offset
FROM ticks
