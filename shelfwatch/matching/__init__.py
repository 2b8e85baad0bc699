"""Entity resolution for listings that refer to the same product."""
