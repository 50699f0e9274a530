"""Structured Streaming jobs: the position consumer, its sinks, and replay."""
