"""Jobs that build, audit, publish and query the listing master and the star schema."""
