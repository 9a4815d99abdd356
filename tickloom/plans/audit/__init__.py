"""Data quality audits for message delivery."""
