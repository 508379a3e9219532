"""Structured Streaming jobs over the stream of sample replies."""
