"""Readers and writers for source extracts, JSON files, and the target database and its collections."""
