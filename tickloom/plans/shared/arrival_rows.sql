-- The arrivals as they are, with times as zone-less UTC.
SELECT symbol, price, make_timestamp(epoch_us(event_time)) AS event_time, log_partition, log_offset, batch_no
FROM tick_arrivals
