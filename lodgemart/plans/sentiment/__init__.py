"""Review sentiment scoring and reporting."""
