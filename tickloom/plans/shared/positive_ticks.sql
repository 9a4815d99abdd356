SELECT * FROM finite_ticks WHERE price > 0
