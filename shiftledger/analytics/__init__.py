"""Reports on the synced tables. Each takes DataFrames and returns a DataFrame."""
