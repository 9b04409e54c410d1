"""Reusable operators that transform DataFrames or write them to storage."""
