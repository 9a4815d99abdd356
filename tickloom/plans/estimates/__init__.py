"""Approximate aggregations using sketches."""
