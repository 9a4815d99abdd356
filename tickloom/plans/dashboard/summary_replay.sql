WITH anchors AS (
    SELECT max(event_time) AS anchor_time FROM finite_ticks GROUP BY date_trunc('minute', event_time)
)
SELECT anchor_time, symbol, avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price,
       count(*) AS points
FROM anchors
JOIN finite_ticks ON event_time BETWEEN anchor_time - INTERVAL 3 MINUTE AND anchor_time
GROUP BY anchor_time, symbol
