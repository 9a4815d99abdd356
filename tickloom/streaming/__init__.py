"""Structured Streaming jobs.

Each job stores its checkpoint and tables in one folder and resumes where it stopped when restarted on that
folder. Writes are idempotent, so a batch that Spark replays after a crash has no further effect.
"""
