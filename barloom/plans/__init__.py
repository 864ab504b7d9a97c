"""Shared query patterns for skewed data, where one key may account for a third of all rows."""
