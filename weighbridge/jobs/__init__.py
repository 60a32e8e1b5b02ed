"""Batch jobs. Each takes (spark, sources, target), publishes tables and returns the stored data."""
