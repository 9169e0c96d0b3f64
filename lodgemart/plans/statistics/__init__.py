"""Hypothesis tests, bootstrap intervals and the price model."""
