"""Structured Streaming jobs over the fleet logs."""
