"""Loan book profiling: missing values, distributions, default rates, correlations and drift."""
