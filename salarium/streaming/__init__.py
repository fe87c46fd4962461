"""Structured Streaming versions of ingestion, preprocessing and live run tracking."""
