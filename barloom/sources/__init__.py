"""Readers for vendor data: zipped bar archives, side tables and ticker listings."""
