"""Structured Streaming versions of the upkeep jobs over the event log."""
