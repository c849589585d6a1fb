"""Operators for preparing language-model training data.

Each module holds one operator: a function from DataFrames to a DataFrame, with a
`run_*` entry that applies it to the tables of one folder. Nothing else in the
library imports this subpackage.
"""
