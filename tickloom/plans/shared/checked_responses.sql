-- Every response with its outcome and the fields of its body.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(response_body) THEN response_body END AS body FROM quote_responses
), fields AS (
    SELECT *, json_extract_string(body, '$.symbol') AS symbol,
           try_cast(json_extract_string(body, '$.price') AS DOUBLE) AS price
    FROM objects
)
SELECT response_id, poller_id, requested_symbol, make_timestamp(epoch_us(fetched_at)) AS fetched_at, symbol, price,
       CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN symbol IS NULL THEN 'bad_body'
            WHEN price IS NULL OR NOT isfinite(price) THEN 'bad_price'
            ELSE 'ok' END AS outcome
FROM fields
