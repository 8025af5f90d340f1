"""Jobs that maintain and validate the snapshot archive."""
