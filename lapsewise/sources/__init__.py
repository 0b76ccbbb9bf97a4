"""Readers and writers for input tables, CSV files, databases and incrementally updated tables."""
