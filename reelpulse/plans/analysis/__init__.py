"""Jobs that analyze each day of the snapshot archive."""
