"""I/O for raw inputs and published tables."""
