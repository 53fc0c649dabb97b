"""Operators that prepare web text for training language models. Nothing else in the library depends on them.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Each operator reads only its
documented columns, so additional columns may have any name. Filter operators pass them through unchanged.
"""
