"""Anaquel: convert relational retail tables into validated document collections with Spark."""

__version__ = "0.1.0"
