"""Payment validation, sampling, enrichment and encoding."""
