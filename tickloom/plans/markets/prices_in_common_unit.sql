WITH rates AS (
    SELECT base_asset, event_time, last(price ORDER BY log_partition, log_offset, price) AS price
    FROM positive_ticks
    JOIN symbol_pairs USING (symbol)
    WHERE quote_asset = 'DOLQ'
    GROUP BY base_asset, event_time
), listed AS (
    SELECT t.*, quote_asset FROM positive_ticks AS t JOIN symbol_pairs USING (symbol)
)
SELECT t.*,
       CASE WHEN quote_asset = 'DOLQ' THEN 1
            WHEN r.event_time >= t.event_time - INTERVAL 2 MINUTE THEN r.price END AS rate,
       t.price * rate AS unit_price
FROM listed AS t
ASOF LEFT JOIN rates AS r ON r.base_asset = t.quote_asset AND r.event_time <= t.event_time
