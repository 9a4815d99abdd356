-- Each record of the usual topic once, with its time as zone-less UTC.
SELECT DISTINCT log_partition, log_offset, make_timestamp(epoch_us(appended_at)) AS appended_at, payload
FROM topic_records
WHERE topic = 'raw_events'
