"""Price and stock reports over the stored history."""
