"""Change detection, digests, and reports on missed or noisy alerts."""
