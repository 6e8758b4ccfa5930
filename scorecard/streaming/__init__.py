"""Structured Streaming jobs and the upsert they share with the batch merge."""
