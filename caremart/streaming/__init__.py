"""Structured Streaming jobs and their upsert sink."""
