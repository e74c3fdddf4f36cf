"""Operators for preparing language-model training data.

Each module holds one operator: a function over DataFrames with its own
general interface.  ``jobs`` applies the operators to whole tables.
"""
