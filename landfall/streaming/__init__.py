"""Structured Streaming ingestion of arriving files and element rows."""
