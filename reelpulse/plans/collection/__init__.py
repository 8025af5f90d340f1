"""Jobs that process landed video API responses."""
