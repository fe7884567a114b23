"""Storage: Parquet tables with atomic commits, organized into warehouse layers."""
