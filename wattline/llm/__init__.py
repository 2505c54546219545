"""Operators that prepare text corpora: cleaning, deduplication, mixing, encoding.

Every operator is a function from DataFrames to DataFrames. Texts are processed
whole, and what an operator returns for nulls, empty texts, repeated rows and
empty tables is stated in its docstring.
"""
