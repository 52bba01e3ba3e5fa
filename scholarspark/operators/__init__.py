"""Transformations from DataFrames to DataFrames.

They take no paths and publish nothing. Most are lazy; those that measure skew or iterate run jobs when
called and keep intermediate tables in the checkpoint folder.
"""
