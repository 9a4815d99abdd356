WITH usable AS (
    SELECT DISTINCT *,
           dense_rank() OVER (PARTITION BY symbol ORDER BY event_time, log_partition, log_offset, price) AS place
    FROM arrival_rows
    WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND isfinite(price) AND price > 0
), accepted AS (
    SELECT *
    FROM usable
    QUALIFY place > coalesce(max(place) OVER (
        PARTITION BY symbol ORDER BY batch_no, place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0)
)
SELECT * EXCLUDE (place), lag(price) OVER (PARTITION BY symbol ORDER BY place) AS previous_price
FROM accepted
QUALIFY price / previous_price NOT BETWEEN 0.98 AND 1.02
