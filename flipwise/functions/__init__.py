"""Column-level functions: address parsing, caps, bins, distances, errors."""
