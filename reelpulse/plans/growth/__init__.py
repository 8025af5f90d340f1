"""Jobs that track videos and channels over time."""
