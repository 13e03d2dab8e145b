"""Data sources and sinks: declared schemas, text formats, raw feeds, catalog tables and versioned tables."""
