"""Jobs that read and write the raw video table as CSV."""
