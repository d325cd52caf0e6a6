"""Reports built on the star schema and the raw layer."""
