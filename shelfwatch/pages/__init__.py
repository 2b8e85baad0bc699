"""Parse captured product pages into validated observations."""
