"""Structured Streaming jobs: lookups, request windows, landing files."""
