"""Structured Streaming jobs over the event topic and scoring requests."""
