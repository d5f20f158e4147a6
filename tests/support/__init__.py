"""Test data and independent, row-by-row reference implementations of the library's logic."""
