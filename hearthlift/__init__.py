"""Household-level advertising measurement on Apache Spark."""

__version__ = "0.1.0"
