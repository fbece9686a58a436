"""Training data preparation for language models: filtering, deduplication, tokenization, packing.

Operators are DataFrame transformations, and `queries` applies them to a directory of tables.
Nothing else in the library depends on this package.
"""
