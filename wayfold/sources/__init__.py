"""Readers and writers for input tables, logger CSV files and persisted result tables."""
