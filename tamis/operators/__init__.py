"""DataFrame transformations that are robust to key skew.

Temporary columns start with an underscore; input columns should not use that prefix.
"""
