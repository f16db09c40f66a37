"""Queries for the queue, the bulletin, the ranking and the drill-down."""
