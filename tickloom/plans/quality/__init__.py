"""Data quality checks for prices."""
