"""Warehouse models, defined as DataFrame transformations that perform no writes."""
