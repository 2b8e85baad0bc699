"""Loading, querying and maintaining the store of platforms, items, SKUs and snapshots."""
