"""The analyses, each a lazy function from input DataFrames to a result DataFrame."""
