"""Readers for the raw topics, the change feed and stored tables."""
