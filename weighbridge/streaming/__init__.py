"""Restartable streaming jobs. Each takes (spark, sources, target) and incrementally updates a stored table."""
