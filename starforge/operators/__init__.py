"""Relational, profiling, key, merge and quality operators over DataFrames."""
