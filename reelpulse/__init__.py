"""Video trend analytics on Spark: collect search results, analyze them and feed the daily reports."""

__version__ = "0.1.0"
