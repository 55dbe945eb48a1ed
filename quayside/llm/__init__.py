"""Operators that turn a raw text corpus into training data.

Every module holds one operator: it takes DataFrames and parameters and returns
DataFrames.  :mod:`quayside.llm.queries` applies the operators to whole tables.
"""
