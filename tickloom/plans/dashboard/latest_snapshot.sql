SELECT * EXCLUDE (age_rank)
FROM ranked_ticks
QUALIFY age_rank = min(age_rank) OVER (PARTITION BY symbol)
