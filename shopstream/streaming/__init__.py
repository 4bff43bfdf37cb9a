"""Structured Streaming jobs and the keyed upsert table they write."""
