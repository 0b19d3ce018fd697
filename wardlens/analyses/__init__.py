"""Analyses of source files, raw tables and models. Each analysis takes DataFrames and returns a DataFrame."""
