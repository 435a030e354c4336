"""Structured Streaming jobs that update tables and reports as new files arrive."""
