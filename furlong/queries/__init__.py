"""Predefined queries over a directory of input tables; each takes (spark, data_dir) and returns a DataFrame."""
