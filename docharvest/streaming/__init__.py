"""Structured Streaming harvest over arriving page captures and probes."""
