SELECT * FROM valid_arrivals
