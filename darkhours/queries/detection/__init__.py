"""Queries for the monthly indicators and the anomaly detection results derived from them."""
