"""Batch jobs that chain operators and models and persist their outputs."""
