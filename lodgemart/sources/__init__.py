"""Data sources and sinks: deliveries, folders, databases and scratch storage."""
