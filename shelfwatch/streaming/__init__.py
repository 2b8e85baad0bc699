"""Structured Streaming jobs that process incoming captures and observations."""
