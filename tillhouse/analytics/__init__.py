"""Reports computed on demand from staging views, fact tables and history tables."""
