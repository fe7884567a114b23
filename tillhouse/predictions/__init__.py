"""Predictive models trained on data before a cutoff. Results also include the actual outcomes for backtesting."""
