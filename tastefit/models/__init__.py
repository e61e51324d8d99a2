"""Fitting, tuning, evaluating and applying rating models."""
