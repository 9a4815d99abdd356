"""Models that are trained on historical ticks, persisted, and used to score new ticks."""
