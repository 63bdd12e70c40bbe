"""Readers: the project's tables, the topic log and API responses."""
