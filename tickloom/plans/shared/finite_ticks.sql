SELECT * FROM valid_ticks WHERE isfinite(price)
