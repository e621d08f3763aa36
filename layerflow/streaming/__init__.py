"""Incremental flows built on Structured Streaming."""
