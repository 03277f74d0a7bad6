"""Structured Streaming jobs. Their output is independent of micro-batch boundaries and restarts."""
