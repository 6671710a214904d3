"""Reports and models. Each takes DataFrames and returns a DataFrame."""
