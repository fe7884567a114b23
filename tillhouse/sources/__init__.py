"""Data sources: the table registry, and readers for Parquet, JDBC, CSV and change feeds."""
