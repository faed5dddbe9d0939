"""DataFrame transformations.

Each is designed for skewed input, where a single key may account for a third of all rows.
"""
