"""Schema definitions, and readers and writers for input, scratch and published tables."""
