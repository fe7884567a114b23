"""Data quality tests. Each test is a function that returns its failing rows; a suite stores and counts them."""
