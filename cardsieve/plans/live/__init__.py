"""Streaming jobs, run by replaying the stored tables."""
