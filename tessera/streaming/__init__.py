"""Structured Streaming jobs over arriving edge observations and matrix entries."""
