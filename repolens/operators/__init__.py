"""DataFrame operators: each takes input DataFrames and returns a lazy result."""
