"""Relational building blocks: windows, latest-per-key, numbering, lateness."""
