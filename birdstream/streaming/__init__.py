"""Checkpointed Structured Streaming jobs over topics and topic archives."""
