"""Card fraud analytics on Spark: ingestion, features, label versioning, models, monitoring and investigations."""

__version__ = "0.1.0"
