"""Sliding-window price statistics."""
