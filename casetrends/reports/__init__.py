"""DataFrame transformations that build report tables and chart datasets."""
