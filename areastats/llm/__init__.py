"""Operators for preparing text corpora: filtering, deduplication, mixing and packing.

Each module holds one operator as functions on DataFrames; ``queries`` applies
them to the ``documents``, ``labels`` and ``pages`` tables.
"""
