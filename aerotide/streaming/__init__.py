"""Structured Streaming jobs: the topic-to-tables load and live aggregates."""
