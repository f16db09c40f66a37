"""Analyses that validate or extend the standard detection results."""
