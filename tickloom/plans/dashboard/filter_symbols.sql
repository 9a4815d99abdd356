SELECT * FROM valid_ticks WHERE symbol IN ('ORVKDOLQ', 'JOXADOLQ', 'talzdolq', 'GONEDOLQ')
