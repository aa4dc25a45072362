"""Incremental versions of the trade jobs with Structured Streaming."""
