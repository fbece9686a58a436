"""Client deduplication and statements."""
