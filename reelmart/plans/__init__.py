"""Transformations that build the star schema tables from source DataFrames."""
