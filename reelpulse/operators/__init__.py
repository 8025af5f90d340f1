"""DataFrame-to-DataFrame transformations, independent of table storage locations."""
