"""Input table readers and idempotent writers."""
