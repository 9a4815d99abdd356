-- Every strictly decoded record of the usual topic in both its windows.
SELECT symbol, bare_price AS price, event_time, appended_at,
       time_bucket(INTERVAL 30 SECOND, event_time) - unnest([0, 1]) * INTERVAL 30 SECOND AS window_start
FROM decoded_records
WHERE topic = 'raw_events' AND event_time IS NOT NULL
