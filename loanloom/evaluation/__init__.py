"""Evaluate predicted default probabilities against actual outcomes."""
