WITH delivered AS (
    SELECT DISTINCT *, dense_rank() OVER (
        ORDER BY event_time DESC, log_partition DESC, log_offset DESC, symbol DESC, price DESC
    ) AS age
    FROM arrival_rows
    WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND NOT isnan(price)
), kept_through_second AS (
    SELECT age FROM (SELECT DISTINCT age FROM delivered WHERE batch_no <= 2)
    QUALIFY row_number() OVER (ORDER BY age) <= if(EXISTS (SELECT 1 FROM delivered WHERE batch_no = 2), 200, 1500)
), offered AS (
    SELECT DISTINCT shown.batch_no, symbol, price, event_time, age
    FROM (SELECT DISTINCT batch_no FROM tick_arrivals) AS shown
    JOIN delivered ON delivered.batch_no <= shown.batch_no
    WHERE shown.batch_no < 2 OR delivered.batch_no > 2 OR age IN (SELECT age FROM kept_through_second)
), histories AS (
    SELECT * FROM offered QUALIFY row_number() OVER (PARTITION BY batch_no ORDER BY age) <= if(batch_no > 2, 5000, 1500)
), selected AS (
    SELECT *, max(event_time) OVER (PARTITION BY batch_no) AS newest
    FROM histories
    WHERE batch_no NOT IN (2, 3) OR symbol IN ('TALZDOLQ', 'MIRQDOLQ', 'GONEDOLQ')
)
SELECT batch_no, symbol, count(*) AS tick_count, min(event_time) AS first_event, arg_min(price, age) AS last_price,
       count(*) FILTER (event_time >= newest - INTERVAL 3 MINUTE) AS points
FROM selected
GROUP BY batch_no, symbol
