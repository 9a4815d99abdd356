SELECT topic, appended_at::DATE AS append_date,
       CASE WHEN NOT is_object THEN 'not_object'
            WHEN symbol IS NULL THEN 'no_symbol'
            WHEN price IS NULL THEN 'bad_price'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN bare_price IS NULL THEN 'quoted_price'
            ELSE 'ok' END AS verdict,
       count(*) AS record_count
FROM (SELECT DISTINCT * FROM decoded_records)
GROUP BY ALL
