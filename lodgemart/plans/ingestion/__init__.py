"""Ingestion of delivered files into the raw layer, and end-to-end warehouse builds."""
