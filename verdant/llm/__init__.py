"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator with its own interface; ``queries`` applies them
to the stored tables. Nothing outside this package imports it.
"""
