"""Structured Streaming jobs over arriving pull files."""
