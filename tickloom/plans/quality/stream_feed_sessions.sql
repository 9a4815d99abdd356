WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) + INTERVAL 2 MINUTE AS opens
    FROM valid_ticks
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY event_time) AS session FROM marked
)
SELECT symbol, min(event_time) AS first_event, max(event_time) AS last_event, count(*) AS tick_count,
       min(price) AS min_price, max(price) AS max_price
FROM numbered
GROUP BY symbol, session
