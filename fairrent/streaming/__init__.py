"""Structured Streaming jobs that process files from a landing directory."""
