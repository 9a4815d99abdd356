SELECT * FROM pair_correlations WHERE shared_minutes >= 10
