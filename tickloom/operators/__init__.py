"""DataFrame-to-DataFrame transformations.

Unless documented otherwise, operators expect `ticks` to be valid and deduplicated. Means require finite prices, while
returns, ratios and conversions require positive prices. `tickloom.operators.cleaning` provides a filter for each case.
"""
