"""Spark ML models that impute fields missing from the legacy schema."""
