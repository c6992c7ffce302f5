"""Structured Streaming jobs for the warehouse. Late-arriving data is never dropped."""
