"""Batch job orchestration: inputs, outputs, execution order and retry behavior."""
