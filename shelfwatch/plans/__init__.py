"""End-to-end monitoring pipelines, composed from the other packages."""
