"""Readers and writers for the panel, its change feed and the side tables."""
