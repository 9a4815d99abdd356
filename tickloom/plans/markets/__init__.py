"""Cross-symbol market analysis."""
