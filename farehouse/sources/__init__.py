"""Readers and writers for source tables, the landing folder, CSV files and stored tables."""
