"""The bar store: partitioned Parquet, its catalog and its side tables."""
