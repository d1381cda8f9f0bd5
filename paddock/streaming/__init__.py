"""Structured Streaming jobs over landed timing documents."""
