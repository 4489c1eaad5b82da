"""Reusable transformations for the jobs. Each takes DataFrames and returns a DataFrame."""
