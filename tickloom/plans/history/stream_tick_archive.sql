SELECT event_time::DATE AS event_date, symbol, count(*) AS tick_count,
       min(event_time) AS first_event, max(event_time) AS last_event,
       min(price) AS min_price, max(price) AS max_price
FROM topic_ticks
GROUP BY ALL
