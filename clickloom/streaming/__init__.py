"""Building blocks for streaming DataFrames."""
