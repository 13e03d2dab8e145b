"""Case investigation: payment history, nearest neighbors and per-payment score explanations."""
