"""Readers and writers for input tables, CSV and JSON files, and SQL databases."""
