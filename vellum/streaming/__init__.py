"""Structured Streaming jobs over the download log and the change feed."""
