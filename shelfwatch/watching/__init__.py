"""Watch lists: fetch planning, fetch coverage and co-watch affinity."""
