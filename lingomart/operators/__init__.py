"""DataFrame transformations: ingestion, versioning, facts and data quality checks."""
