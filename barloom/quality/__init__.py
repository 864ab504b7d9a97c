"""Data quality checks not run during ingestion: invalid values, gaps, restatements and outliers."""
