"""Incremental jobs on Structured Streaming that resume after a stop."""
