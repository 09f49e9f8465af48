"""Incremental (Structured Streaming) versions of the log pipelines."""
