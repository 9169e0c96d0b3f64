"""Jobs that transform the raw layer into the clean layer."""
