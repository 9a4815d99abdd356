"""Publishing quotes and decoding messages."""
