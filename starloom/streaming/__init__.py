"""Structured Streaming jobs for feeds that arrive continuously."""
