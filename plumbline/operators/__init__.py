"""Distributed DataFrame operators. They take column names and work with any schema."""
