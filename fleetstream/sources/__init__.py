"""Readers for the fleet logs, batch and streaming."""
