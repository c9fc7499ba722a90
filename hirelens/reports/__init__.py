"""Analytical reports over the star schema. Each report takes DataFrames and returns a DataFrame."""
