"""Jobs that fit models to the archive."""
