"""Readers and writers for input tables, raw CSV files, CSV feeds and stored tables."""
