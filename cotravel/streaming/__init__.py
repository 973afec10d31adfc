"""Structured Streaming jobs for incoming log files and the live feed."""
