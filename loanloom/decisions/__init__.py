"""Risk tiers, expected loss, revenue and approval thresholds derived from default probabilities."""
