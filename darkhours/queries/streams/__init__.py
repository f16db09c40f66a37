"""Queries that run a streaming job over the releases and return its final table."""
