"""Payment ingestion and export: raw feeds, file exports and table appends."""
