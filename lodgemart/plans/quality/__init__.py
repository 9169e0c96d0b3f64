"""Checks for duplicates, outliers and domain violations in the raw listings."""
