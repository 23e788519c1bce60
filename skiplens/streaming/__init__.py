"""Structured Streaming jobs that keep the lines, claims and reports current as lines arrive."""
