"""Structured Streaming jobs that update stored tables. Results are independent of batch boundaries and restarts."""
