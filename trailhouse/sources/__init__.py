"""I/O for input datasets, raw JSON folders, lake tables and scratch space."""
