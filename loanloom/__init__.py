"""Loan-risk analytics on Spark: from raw loan exports to default models and approval policies."""

__version__ = "0.1.0"
