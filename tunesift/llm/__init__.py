"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, a text operator returns one row per input row, passes other columns
through, overwrites any that share a name with an output column, treats null text as an empty
string and returns no rows for empty input.
"""
