SELECT symbol, row_number() OVER (ORDER BY symbol) AS list_position
FROM valid_ticks
GROUP BY symbol
