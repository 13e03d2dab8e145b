"""Rule-based risk scores and flags."""
