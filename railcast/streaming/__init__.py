"""Structured Streaming versions of the collector and the opt-in dedupe."""
