"""Jobs that incrementally refresh stored tables as new loads arrive."""
