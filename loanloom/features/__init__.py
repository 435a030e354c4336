"""Feature engineering: imputation, encoding, scaling, train/test splitting and class balancing."""
