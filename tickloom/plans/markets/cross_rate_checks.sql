WITH listed AS (
    SELECT * FROM closes JOIN symbol_pairs USING (symbol)
)
SELECT c.symbol, c.minute_start, c.close_price, b.close_price / q.close_price AS implied_price,
       c.close_price / implied_price AS price_ratio
FROM listed AS c
JOIN listed AS b ON b.base_asset = c.base_asset AND b.quote_asset = 'DOLQ' AND b.minute_start = c.minute_start
JOIN listed AS q ON q.base_asset = c.quote_asset AND q.quote_asset = 'DOLQ' AND q.minute_start = c.minute_start
WHERE c.base_asset <> 'DOLQ' AND c.quote_asset <> 'DOLQ'
