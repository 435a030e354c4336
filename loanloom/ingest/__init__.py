"""Ingest raw exports and servicing updates into typed, labeled loan records."""
