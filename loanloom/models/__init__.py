"""Loan default models: a fixed scorecard, logistic regression and a random forest."""
