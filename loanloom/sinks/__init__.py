"""Data sinks: output folders and versioned tables."""
