"""Structured Streaming jobs. Each stores its checkpoint alongside its output and resumes from it on restart."""
