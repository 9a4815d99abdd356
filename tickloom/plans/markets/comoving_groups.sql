WITH RECURSIVE links AS (
    SELECT unnest([symbol_a, symbol_b]) AS near, unnest([symbol_b, symbol_a]) AS far
    FROM pair_correlations
    WHERE shared_minutes >= 30 AND correlation >= 0.7
), reachable(symbol, other) AS (
    SELECT symbol, symbol FROM minute_returns
    UNION
    SELECT symbol, far FROM reachable JOIN links ON near = other
)
SELECT symbol, min(other) AS group_symbol, count(DISTINCT other) AS group_size
FROM reachable
GROUP BY symbol
