"""I/O for reading extracts and exports, staging intermediate results, and publishing tables."""
