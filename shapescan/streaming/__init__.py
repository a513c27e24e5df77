"""Structured Streaming jobs that update profiles incrementally."""
