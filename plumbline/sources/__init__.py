"""Readers and writers for tables, raw CSV files, models and reports."""
