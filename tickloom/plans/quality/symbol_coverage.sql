WITH seen AS (
    SELECT symbol, count(*) AS ticks, max(event_time) AS last_event FROM valid_ticks GROUP BY symbol
)
SELECT symbol,
       CASE WHEN base_asset IS NULL THEN 'unlisted'
            WHEN ticks IS NULL THEN 'silent'
            WHEN last_event >= max(last_event) OVER () - INTERVAL 3 MINUTE THEN 'live'
            ELSE 'stale' END AS feed_state,
       coalesce(ticks, 0) AS tick_count, last_event
FROM seen
FULL JOIN symbol_pairs USING (symbol)
