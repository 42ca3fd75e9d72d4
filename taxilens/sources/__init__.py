"""Readers for trip feeds, CSV lookups and topic records, and table writers."""
