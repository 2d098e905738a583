"""Structured Streaming jobs that keep tables current as rows arrive."""
