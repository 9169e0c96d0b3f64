"""Column-level profiling of the stored tables."""
