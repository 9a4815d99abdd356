SELECT * FROM merged_ticks
