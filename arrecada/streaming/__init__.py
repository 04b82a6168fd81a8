"""Structured Streaming jobs over the debt feed arriving as files."""
