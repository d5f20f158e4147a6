"""Structured Streaming jobs over the feed of arriving documents."""
