"""Preparing text corpora for language-model training: filtering, deduplication, mixing, packing.

Operators take and return DataFrames.  Intermediate tables go to the session's shared folder.
"""
