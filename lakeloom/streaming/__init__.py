"""Structured Streaming helpers for sources, event-time windows and query execution."""
