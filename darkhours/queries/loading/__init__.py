"""Queries that clean, validate and load releases."""
