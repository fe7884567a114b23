"""A Spark data warehouse for an online shop: ingestion, history tables, marts, data tests, streaming and predictions."""

__version__ = "0.1.0"
