"""Operators that turn a table of documents into training data for language models.

Unless documented otherwise, each operator returns one row per input row, including duplicates.
Input columns are passed through, except those overwritten by an output column of the same name.
"""
