"""Operators that turn crawled text into training data; each module is one operator on DataFrames."""
