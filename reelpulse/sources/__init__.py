"""Data sources and sinks: schema definitions, raw JSON and CSV input, and output tables."""
