"""Plumbline: exploratory data analysis, regression model tuning and scoring on Spark."""

__version__ = "0.1.0"
