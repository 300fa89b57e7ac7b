"""Incremental loads over the bronze area with Structured Streaming."""
