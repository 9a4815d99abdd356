WITH RECURSIVE priced AS (
    SELECT symbol, base_asset, quote_asset, last(close_price ORDER BY minute_start) AS price
    FROM closes
    JOIN symbol_pairs USING (symbol)
    GROUP BY ALL
), links AS (
    SELECT symbol, quote_asset AS near, base_asset AS asset, price AS factor FROM priced
    UNION ALL
    SELECT symbol, base_asset, quote_asset, 1 / price FROM priced
), reached(asset, hops, via_symbol, unit_value) USING KEY (asset) AS (
    SELECT 'DOLQ', 0, NULL::VARCHAR, 1::DOUBLE
    UNION ALL
    SELECT l.asset, min(r.hops) + 1, min(l.symbol), arg_min(r.unit_value * l.factor, l.symbol)
    FROM reached AS r
    JOIN links AS l ON l.near = r.asset
    WHERE l.asset NOT IN (SELECT asset FROM recurring.reached)
    GROUP BY l.asset
)
SELECT *
FROM (SELECT DISTINCT unnest([base_asset, quote_asset]) AS asset FROM symbol_pairs)
LEFT JOIN reached USING (asset)
