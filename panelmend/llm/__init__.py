"""Operators that turn raw documents into training data for language models.

Unless documented otherwise, each operator takes a DataFrame and returns all rows, including duplicates, with output
columns added. Output columns overwrite input columns of the same name; all other columns pass through unchanged.
"""
