"""OHLC bars, averages and returns."""
