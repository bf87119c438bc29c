"""Incremental loading of delivered result files with Structured Streaming."""
