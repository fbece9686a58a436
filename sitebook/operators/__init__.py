"""Reusable DataFrame transformations.

All operators are designed for skewed data: a hot key may hold a large share of the rows, so none
of them collects such a group into a single task.
"""
