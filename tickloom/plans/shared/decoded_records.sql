-- Every record with the fields of its payload: `bare_price` as an unquoted number, `price` as any finite one.
WITH texts AS (
    SELECT *, try(decode(payload)) AS body FROM topic_records
), objects AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS message
    FROM texts
), fields AS (
    SELECT *, json_type(message, '$.price') AS price_type,
           try_cast(json_extract_string(message, '$.price') AS DOUBLE) AS number,
           json_extract_string(message, '$.event_time') AS time_text
    FROM objects
)
SELECT topic, log_partition, log_offset, make_timestamp(epoch_us(appended_at)) AS appended_at,
       message IS NOT NULL AS is_object,
       json_extract_string(message, '$.symbol') AS symbol,
       CASE WHEN price_type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN number END AS bare_price,
       CASE WHEN isfinite(number) THEN number END AS price,
       CASE WHEN regexp_matches(time_text, '^\d{4}-\d\d-\d\d[T ].*(Z|[+-]\d\d(:?\d\d)?)$')
            THEN make_timestamp(epoch_us(try_cast(time_text AS TIMESTAMPTZ)))
            WHEN regexp_matches(time_text, '^\d{4}-\d\d-\d\d([T ]|$)')
            THEN try_cast(time_text AS TIMESTAMP) END AS event_time
FROM fields
