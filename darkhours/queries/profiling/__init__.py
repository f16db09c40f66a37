"""Queries that profile the raw releases."""
