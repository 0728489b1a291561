"""Preparation of training text: filtering, near-duplicate search, mixing, packing, formatting and scoring.

Each module holds one operator on DataFrames; ``jobs`` applies them to a folder
of Parquet tables. Nothing outside this subpackage imports it.
"""
