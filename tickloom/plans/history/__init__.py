"""Tick storage: bounded histories and the archive."""
