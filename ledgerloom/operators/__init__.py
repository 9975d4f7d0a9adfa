"""Reusable DataFrame operators: deduplication, surrogate keys, look-ups,
roll-ups, column mapping and table layout."""
