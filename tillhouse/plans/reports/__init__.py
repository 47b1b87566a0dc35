"""Reports built on the fact and window tables."""
