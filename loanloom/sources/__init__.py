"""Data sources: stored tables, CSV export files and synthetic loan data."""
