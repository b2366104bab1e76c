"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator on DataFrames and the job that applies it to an
exported table. Nothing else in the library depends on this subpackage.
"""
