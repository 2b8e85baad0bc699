"""Models trained on the snapshot history and watch lists."""
